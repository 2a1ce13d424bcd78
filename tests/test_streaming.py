"""Streams over a landing folder of made-up payload files."""

import json
import os
import tempfile

from adstar.functions import CALENDAR_START
from adstar.operators.pipeline import fill_calendar
from adstar.sources.warehouse import Warehouse
from adstar.streaming.landing import (
    deduped_events, stream_daily_counts, stream_dedupe_events, stream_landing_files,
)

# Made-up payload files, in arrival order: id 1 arrives twice, one file is cut off.
FILES = [
    ("day1/a.json", [{"id": "1", "element_id": "first", "issue_date": "2025-01-01 10:00:00", "event": "click"},
                     {"id": 2, "unity_user_id": "u-2", "issue_date": "2025-01-01 11:00:00", "event": "dwell", "amount": 3.5}]),
    ("day1/b.json", "[{\"id\": \"9\", "),
    ("day2/c.json", [{"id": "1", "element_id": "second", "issue_date": "2025-01-02 10:00:00", "event": "click"},
                     {"id": "3", "issue_date": "bad", "event": "view", "extra": "ignored"}]),
    ("day2/d.json", []),
]


def landing_folder():
    root = tempfile.mkdtemp(prefix="adstar-landing-")
    for i, (name, body) in enumerate(FILES):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body if isinstance(body, str) else json.dumps(body))
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    return root


def test_landing_stream_loads_each_file_once_and_archives(spark):
    landing, archive = landing_folder(), tempfile.mkdtemp(prefix="adstar-archive-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="adstar-wh-")).create()
    fill_calendar(wh, CALENDAR_START)
    ckpt = tempfile.mkdtemp(prefix="adstar-ckpt-")
    quarantine = os.path.join(wh.root, "quarantine")
    run = lambda: stream_landing_files(spark, landing, wh, ckpt, quarantine, files_per_trigger=1, archive_dir=archive)
    run().awaitTermination()
    facts = {r.event_id: r for r in wh.read("fact_events").collect()}
    assert sorted(facts) == [1, 2, 3]
    assert facts[1].element_id == "first"
    assert facts[3].event_timestamp is None
    assert [r.file_name for r in spark.read.parquet(quarantine).collect()] == ["day1/b.json"]
    archived = [os.path.join(r, f) for r, _, fs in os.walk(archive) for f in fs]
    remaining = [os.path.join(r, f) for r, _, fs in os.walk(landing) for f in fs]
    assert archived and len(archived) + len(remaining) == len(FILES)
    run().awaitTermination()
    assert sorted(r.event_id for r in wh.read("fact_events").collect()) == [1, 2, 3]


def test_dedupe_and_daily_count_streams(spark):
    landing = landing_folder()
    out = tempfile.mkdtemp(prefix="adstar-dedupe-")
    ckpt = tempfile.mkdtemp(prefix="adstar-ckpt-")
    stream_dedupe_events(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    stream_dedupe_events(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in deduped_events(spark, out).collect())
    assert got == [(1, "day1/a.json", 2), (2, "day1/a.json", 1), (3, "day2/c.json", 1)]
    counts_path = os.path.join(tempfile.mkdtemp(prefix="adstar-counts-"), "counts")
    stream_daily_counts(spark, landing, counts_path, tempfile.mkdtemp(prefix="adstar-ckpt-"), files_per_trigger=2).awaitTermination()
    counts = sorted((str(r.event_date), r.event, r.rows) for r in spark.read.parquet(counts_path).collect())
    assert counts == [("2025-01-01", "click", 1), ("2025-01-01", "dwell", 1), ("2025-01-02", "click", 1), ("None", "view", 1)]
