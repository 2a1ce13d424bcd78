"""The cleaning step: raw event text in, one typed staging row out per event.

``clean_events`` is one narrow projection (no shuffle), valid on batch and
streaming frames.  It never drops or deduplicates a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adstar import schemas
from adstar.functions import (
    banner_name, banner_size, category_levels, event_unit, parse_double, parse_long,
    standardize_city, standardize_country,
)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the columns of ``schema`` in its order; missing ones become typed nulls."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def staging_columns(raw: DataFrame) -> list[Column]:
    """The 18 staging columns computed from the 14 raw text fields, in staging order."""
    l1, l2, l3 = category_levels("category")
    return [
        parse_long("id").alias("id"),
        F.col("url"),
        F.col("element_id"),
        F.col("event"),
        parse_double("sentiment").alias("sentiment"),
        F.col("unity_user_id"),
        F.col("entities"),
        F.col("ip"),
        standardize_country("country").alias("country"),
        standardize_city("city").alias("city"),
        F.col("issue_date"),
        banner_name("banner_id").alias("banner_name"),
        banner_size("banner_id").alias("banner_size"),
        event_unit("event").alias("unit_name"),
        parse_double("amount").alias("unit_value"),
        l1.alias("category_l1"),
        l2.alias("category_l2"),
        l3.alias("category_l3"),
    ]


def clean_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw events into staging rows, carrying the ``keep`` columns after them.

    A raw field the frame lacks reads as null.
    """
    present = set(raw.columns)
    fields = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schemas.RAW_EVENT.fields
    ]
    full = raw.select(*fields, *keep)
    return full.select(*staging_columns(full), *keep)


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Rows whose natural key columns are all present; an empty string is a valid key."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)
