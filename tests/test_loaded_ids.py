"""The bucketed index of stored event ids."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from adstar.plans import feed_reports, loads
from adstar.sources import Warehouse
from adstar.sources.loaded_ids import LoadedIds


@pytest.fixture
def facts(spark):
    """Writes event ids as one more file of a fact table and reads the table."""
    root = tempfile.mkdtemp(prefix="adstar-facts-")

    def add(ids, mode="append"):
        spark.createDataFrame([(i,) for i in ids], "event_id bigint").coalesce(1).write.mode(mode).parquet(root)
        return spark.read.parquet(root)

    return add


def found(index, spark, ids):
    return sorted(r.event_id for r in index.seen(spark.createDataFrame([(i,) for i in ids], "id bigint")).collect())


def test_index_follows_the_fact_files(spark, facts):
    path = tempfile.mkdtemp(prefix="adstar-ids-")
    index = LoadedIds(spark, path, buckets=4).sync(facts([1, 2, 2**63 - 1]))
    assert found(index, spark, [2, 2, 3, None, 2**63 - 1]) == [2, 2**63 - 1]
    index.sync(facts([3]))
    assert index.sync(facts([])).read().count() == 4
    # Another session finds the stored index and declares it anew.
    spark.sql(f"DROP TABLE {index.table}")
    assert found(LoadedIds(spark, path, buckets=4), spark, [3, 4]) == [3]
    rewritten = facts([4, 5], mode="overwrite")
    assert found(index.sync(rewritten), spark, [1, 2, 3, 4, 5]) == [4, 5]
    assert found(LoadedIds(spark, path, buckets=3).sync(rewritten), spark, [3, 4]) == [4]


def test_stored_ids_are_neither_shuffled_nor_sorted(spark, facts):
    index = LoadedIds(spark, tempfile.mkdtemp(prefix="adstar-ids-"), buckets=4).sync(facts(range(1000)))
    plan = index.seen(spark.range(500, 1500).union(spark.range(2**63 - 2, 2**63 - 1)))._jdf.queryExecution().executedPlan().toString()
    history = re.search(r"ShuffledHashJoin.*?\n(.*?FileScan[^\n]*)", plan, re.S).group(1)
    assert "Exchange" not in history and "Sort" not in history and "SelectedBucketsCount: 4 out of 4" in history


def test_registered_plans_don_t_move_the_history(spark, sf_tiny):
    for job in (loads.load_fact_events, feed_reports.exclude_loaded_events):
        plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
        assert "wh_events.parquet" not in plan and "Bucketed: true" in plan


def test_an_id_far_from_all_others_changes_nothing(spark, sf_tiny):
    wh = loads.extended_warehouse(spark, sf_tiny, "far-id")
    staged = wh.base["fact_events"].select(F.col("event_id").alias("id")).limit(30)
    far = staged.union(spark.createDataFrame([(2**63 - 1,), (-(2**63),)], "id bigint"))
    ids = lambda batch: {r.event_id for r in wh.tables_for(batch)["fact_events"].collect()}
    assert ids(far) == ids(staged) == {r.id for r in staged.collect()} and isinstance(wh, Warehouse)
