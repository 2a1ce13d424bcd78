"""Stream jobs over a table of landed files: bounded micro-batches, files out of order, stops and restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from adstar.plans import streams


@pytest.fixture
def growing_tables(spark, sf_tiny):
    """A copy of the tables in which landed files arrive in four parts, the latest first; adds one part a call."""
    root = tempfile.mkdtemp(prefix="adstar-tables-")
    for name in os.listdir(sf_tiny):
        if name.startswith("wh_"):
            shutil.copy(os.path.join(sf_tiny, name), root)
    files = spark.read.parquet(f"{sf_tiny}/landing_files.parquet").toPandas().sort_values(["landed_at", "file_name"], ascending=False)
    # Made up for the test: the first file to land comes again last, under another name and with other events of the same ids.
    copy = files.iloc[-1:].assign(file_name="zz-changed.json", landed_at=files.landed_at.max(), body=lambda f: f.body.str.replace('"event": "', '"event": "late ').str.replace('"event":"', '"event":"late '))
    files = copy._append(files)
    os.makedirs(f"{root}/landing_files.parquet")
    parts = iter([files.iloc[i * len(files) // 4 : (i + 1) * len(files) // 4] for i in range(4)])

    def add():
        part = next(parts)
        spark.createDataFrame(part).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(f"{root}/landing_files.parquet")
        return root

    return add


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_loads_in_bounded_steps_give_the_facts_of_one_load(spark, growing_tables):
    state = tempfile.mkdtemp(prefix="adstar-state-")
    growing_tables()
    streams.landing_stream_load(spark, growing_tables(), state, bytes_per_trigger=1)
    growing_tables()
    root = growing_tables()
    in_steps = streams.landing_stream_load(spark, root, state, bytes_per_trigger=1)
    batches = spark.read.parquet(f"{state}/warehouse/landed_batches")
    assert batches.count() == 4
    at_once = streams.landing_stream_load(spark, root)
    assert rows(in_steps) == rows(at_once) and in_steps.count() > 100
    assert not in_steps.where("event_name like 'late %'").count()


def test_ids_and_counts_go_on_after_a_stop(spark, growing_tables):
    ids, counts = (tempfile.mkdtemp(prefix="adstar-state-") for _ in range(2))
    for _ in range(3):
        root = growing_tables()
        found, counted = streams.stream_dedupe_events(spark, root, ids), streams.stream_daily_counts(spark, root, counts)
        assert rows(found) == rows(streams.stream_dedupe_events(spark, root))
        assert rows(counted) == rows(streams.stream_daily_counts(spark, root))
    emitted = spark.read.parquet(f"{ids}/ids").where("is_new")
    assert emitted.count() == emitted.select("id").distinct().count() == found.count()
    # The last batch holds rows for its own ids alone.
    last = spark.read.parquet(f"{ids}/ids").groupBy("batch").count().orderBy(F.desc("batch")).first()
    assert last["count"] < found.count()
