"""Calls and landed files loaded together, in order of arrival; all events are made up for the test."""

import datetime as dt
import json

import pytest

from adstar.operators import ingest
from adstar.operators.pipeline import fill_calendar
from adstar.schemas import BANNER_FEED, FETCH_LOG, LANDING_FILES, RAW_FIELDS
from adstar.session import scratch_dir
from adstar.sources.warehouse import Warehouse


def at(minute):
    return dt.datetime(2025, 1, 1, 12, minute)


def event(event_id, user="u"):
    return {"id": event_id, "event": "click", "unity_user_id": user, "issue_date": "2025-01-01 10:00:00"}


def arrivals(spark):
    calls = [(1, at(0), at(5), 200, None), (1, at(0), at(5), 200, None), (2, at(0), at(1), 500, "down"), (3, at(0), at(7), 200, None), (4, at(0), at(8), None, None)]
    fetched = [(1, event("10", "late")), (1, event("11")), (1, event("11")), (1, event("junk")), (2, event("99"))]
    feed = [tuple(e.get(f) for f in RAW_FIELDS) + (fetch, at(0)) for fetch, e in fetched]
    bodies = {
        "a b.json": (at(2), json.dumps([event("10", "early"), event("12")])),
        "c.json": (at(5), json.dumps([event("11", "tie"), event("13")])),
        "cut.json": (at(3), '[{"id": "14"'),
        "none.json": (at(4), "[]"),
    }
    files = [(name, landed, body) for name, (landed, body) in bodies.items()]
    return spark.createDataFrame(calls, FETCH_LOG), spark.createDataFrame(feed, BANNER_FEED), spark.createDataFrame(files, LANDING_FILES)


UNITS = {
    ("api", "1", at(5), "loaded", 4, 1),
    ("api", "2", at(1), "failed", 0, 0),
    ("api", "3", at(7), "empty", 0, 0),
    ("api", "4", at(8), "failed", 0, 0),
    ("file", "a b.json", at(2), "loaded", 2, 2),
    ("file", "c.json", at(5), "loaded", 2, 1),
    ("file", "cut.json", at(3), "failed", 0, 0),
    ("file", "none.json", at(4), "empty", 0, 0),
}


def check_tables(spark, wh, units):
    assert sorted(map(tuple, units.collect())) == sorted(UNITS)
    users = {r.user_sk: r.user_id for r in wh.read("dim_user").collect()}
    facts = [(r.event_id, users[r.user_sk]) for r in wh.read("fact_events").collect()]
    assert sorted(facts) == [(10, "early"), (11, "u"), (12, "u"), (13, "u")]
    assert [r.file_name for r in spark.read.parquet(wh.path("landing_quarantine")).collect()] == ["cut.json"]
    assert sorted(r.file_name for r in spark.read.parquet(wh.path("landing_archive")).collect()) == ["a b.json", "c.json", "none.json"]


def test_units_load_in_order_of_arrival_and_once(spark):
    wh = Warehouse(spark, scratch_dir(spark, "ingest")).create()
    fill_calendar(wh, dt.date(2025, 1, 1), dt.date(2025, 1, 2))
    check_tables(spark, wh, ingest.load_arrivals(wh, *arrivals(spark)))
    check_tables(spark, wh, ingest.load_arrivals(wh, *arrivals(spark)))


def test_a_stopped_load_keeps_its_counts(spark, monkeypatch):
    wh = Warehouse(spark, scratch_dir(spark, "ingest")).create()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "write_load", stop)
        with pytest.raises(RuntimeError):
            ingest.load_arrivals(wh, *arrivals(spark))
    check_tables(spark, wh, ingest.load_arrivals(wh, *arrivals(spark)))
