"""A stored summary of facts per day and banner, kept up to date by replacing only the days that change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.session import materialize
from adstar.sources.warehouse import Warehouse

SUMMARY = "event_date date, banner_sk bigint, events bigint, impressions bigint, clicks bigint, users bigint, dwell_seconds double"


def summarize_days(facts: DataFrame) -> DataFrame:
    """Events, impressions, clicks, users and dwell time per day and banner; nulls are groups of their own."""
    return facts.groupBy("event_date", "banner_sk").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "impression").alias("impressions"),
        F.count_if(F.col("event_name") == "click").alias("clicks"),
        F.count_distinct("user_sk").alias("users"),
        F.coalesce(F.sum(F.when(F.col("unit_name") == "seconds", F.col("unit_value"))), F.lit(0.0)).alias("dwell_seconds"),
    )


def read_summary(warehouse: Warehouse) -> DataFrame:
    """The stored summary."""
    stored = warehouse.spark.read.schema(SUMMARY).parquet(warehouse.path("daily_summary"))
    return stored.select("event_date", *[c for c in stored.columns if c != "event_date"])


def _replace_days(warehouse: Warehouse, summary: DataFrame) -> None:
    # One file a day, or a few for days with very many banners.
    writer = summary.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(warehouse.path("daily_summary"))


def create_summary(warehouse: Warehouse) -> None:
    """Store the summary of all facts that the warehouse holds."""
    _replace_days(warehouse, summarize_days(warehouse.read("fact_events")))


def append_and_summarize(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Append new ``facts`` and replace the summary of their days; the summary rows of these days.

    The days are noted before the facts are stored.  After a stop, the next call also replaces the days
    that the stopped one left behind, even if it brings no facts itself.
    """
    spark, noted = warehouse.spark, warehouse.path("days_to_summarize")
    facts = materialize(facts, "new_facts")
    facts.select("event_date").distinct().write.mode("append").parquet(noted)
    days = spark.read.schema("event_date date").parquet(noted).distinct()
    warehouse.append_facts(facts)
    summary = materialize(summarize_days(warehouse.facts_of(days)), "refreshed_days")
    if not summary.isEmpty():
        _replace_days(warehouse, summary)
    spark.createDataFrame([], "event_date date").write.mode("overwrite").parquet(noted)
    return summary
