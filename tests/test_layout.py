"""How fact files are laid out."""

import tempfile

from pyspark.sql import functions as F

from adstar.schemas import FACT_COLUMNS
from adstar.sources import Tables, Warehouse


def test_files_of_a_day_hold_different_users(spark, sf_small):
    day = Tables(spark, sf_small).wh_events.withColumn("event_date", F.lit("2025-01-01").cast("date")).select(*FACT_COLUMNS)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="adstar-wh-")).create()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.append_facts(day)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = wh.read("fact_events").where("user_sk is not null").groupBy(F.input_file_name().alias("file"))
    ranges = sorted((r.low, r.high) for r in stored.agg(F.min("user_sk").alias("low"), F.max("user_sk").alias("high")).collect())
    assert len(ranges) > 4
    assert all(high <= low for (_, high), (low, _) in zip(ranges, ranges[1:]))
