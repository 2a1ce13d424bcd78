"""Calendar attributes of a day and a day spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions.keys import date_key

# The range the warehouse calendar covers.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

CALENDAR_COLUMNS = (
    "time_sk", "date", "year", "quarter", "month", "month_name",
    "day", "day_of_week", "day_name", "is_weekend",
)


def calendar_attributes(d: Column | str) -> list[Column]:
    """The calendar columns of a date: key, parts, full English names, weekend flag.

    day_of_week runs from 1 = Sunday to 7 = Saturday; weekends are 1 and 7.
    """
    day = F.col(d) if isinstance(d, str) else d
    dow = F.dayofweek(day)
    return [
        date_key(day).alias("time_sk"),
        day.alias("date"),
        F.year(day).cast("bigint").alias("year"),
        F.quarter(day).cast("bigint").alias("quarter"),
        F.month(day).cast("bigint").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).cast("bigint").alias("day"),
        dow.cast("bigint").alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
    ]


def date_spine(spark: SparkSession, start: dt.date | Column, end: dt.date | Column) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in column ``date``.

    The days are generated by Spark from the two bounds (a range of ids), so the
    spine is split over tasks like any other range.
    """
    if isinstance(start, dt.date) and isinstance(end, dt.date):
        n = (end - start).days + 1
        if n <= 0:
            return spark.range(0).select(F.lit(None).cast("date").alias("date"))
        return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    raise TypeError("date_spine takes two dates")


def calendar_rows(days: DataFrame, date_column: str = "date") -> DataFrame:
    """Calendar rows for the dates in ``days``."""
    return days.select(*calendar_attributes(F.col(date_column)))
