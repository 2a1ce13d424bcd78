"""Lookups that stay spread over tasks whatever the keys."""

import collections

import pytest
from pyspark.sql import functions as F

from adstar.operators import joins
from adstar.plans import enrichment, feed_reports
from adstar.sources import Tables


@pytest.fixture
def shuffled(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_without_a_key_and_rows_of_a_hot_key_are_spread(shuffled):
    key = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50))
    rows = shuffled.range(6000).withColumn("key", key)
    table = shuffled.createDataFrame([("hot", 1), ("k2", 2), ("k3", 3)], "key string, value int")
    hot = joins.hot_keys(rows, {"key": ["key"]}, least=1000)
    assert len(hot["key"]) == 1
    found = joins.lookup(rows, {"key": "key"}, table, ["value"], ["id"], hot["key"])
    got = found.withColumn("task", F.spark_partition_id()).collect()
    value = {"hot": 1, "k2": 2, "k3": 3}
    assert sorted((r.id, r.key, r.value) for r in got) == [(r.id, r.key, value.get(r.key)) for r in sorted(rows.collect())]
    for key in (None, "hot"):
        tasks = collections.Counter(r.task for r in got if r.key == key)
        assert len(tasks) == 8 and max(tasks.values()) < 600


def test_all_keys_hot_gives_the_same_result(shuffled, sf_tiny, monkeypatch):
    rows = lambda: sorted(map(str, feed_reports.feed_dimension_keys(shuffled, sf_tiny).collect()))
    plain = rows()
    monkeypatch.setattr(joins, "HOT_ROWS", 5)
    assert rows() == plain


def test_facts_are_read_once_for_all_their_attributes(shuffled, sf_tiny):
    plan = enrichment.with_attributes(Tables(shuffled, sf_tiny))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("event_timestamp#") and sum("FileScan" in line and "event_id" in line for line in plan.splitlines()) == 1
