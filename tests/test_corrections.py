"""Corrections replace stored facts, and the daily summary follows the facts.  All events here are made up for the test."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from adstar.operators.cleaning import clean_events
from adstar.operators.corrections import load_corrections
from adstar.operators.facts import new_facts
from adstar.operators.pipeline import fill_calendar
from adstar.operators.summary import append_and_summarize, create_summary, read_summary, summarize_days
from adstar.sources import Warehouse


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="adstar-wh-")).create()
    fill_calendar(wh, dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    return wh


def staged(spark, *events):
    rows = [(str(i), fetch, event, day and f"{day} 10:00:00", user, "5", "b_1x1") for i, fetch, event, day, user in events]
    feed = spark.createDataFrame(rows, "id string, fetch_id bigint, event string, issue_date string, unity_user_id string, amount string, banner_id string")
    return clean_events(feed, keep=("fetch_id",))


def stored(wh):
    return sorted((r.event_id, r.event_name, str(r.event_date)) for r in wh.read("fact_events").collect())


def correct(wh, batch):
    return {r.event_id: r.action for r in load_corrections(wh, batch, [-F.col("fetch_id")]).collect()}


def test_the_latest_copy_replaces_what_is_stored(spark, warehouse):
    first = staged(spark, (1, 1, "click", "2025-01-01", "u"), (2, 1, "view", "2025-01-01", "u"), (3, 1, "view", "2025-01-02", "v"))
    assert correct(warehouse, first) == {1: "inserted", 2: "inserted", 3: "inserted"}
    again = staged(
        spark, (1, 1, "click", "2025-01-01", "u"), (1, 3, "hover", "2025-01-03", "u"), (1, 2, "late", "2025-01-04", "u"),
        (3, 2, "view", None, "v"), (4, 2, "view", "2025-01-02", "w"), (2, 2, "view", "2025-01-01", "u"),
    )
    assert correct(warehouse, again) == {1: "updated", 3: "updated", 4: "inserted"}
    expected = [(1, "hover", "2025-01-03"), (2, "view", "2025-01-01"), (3, "view", "None"), (4, "view", "2025-01-02")]
    assert stored(warehouse) == expected
    assert sorted(r.user_id for r in warehouse.read("dim_user").collect()) == ["u", "v", "w"]
    assert correct(warehouse, again) == {}
    assert stored(warehouse) == expected


def test_repeated_facts_become_one(spark, warehouse):
    batch = staged(spark, (1, 1, "click", "2025-01-01", "u"))
    facts = new_facts(batch, warehouse.read("fact_events"), warehouse.read("dim_time"))
    warehouse.append_facts(facts)
    warehouse.append_facts(facts.withColumn("event_date", F.lit("2025-01-02").cast("date")))
    assert correct(warehouse, batch) == {1: "updated"}
    assert stored(warehouse) == [(1, "click", "2025-01-01")]


def facts(wh, batch):
    return new_facts(batch, wh.read("fact_events"), wh.read("dim_time"))


def summary_is_whole(wh):
    rows = [sorted(map(str, frame.collect())) for frame in (read_summary(wh), summarize_days(wh.read("fact_events")))]
    return rows[0] == rows[1]


def test_only_days_with_new_facts_are_refreshed(spark, warehouse, monkeypatch):
    warehouse.append_facts(facts(warehouse, staged(spark, (1, 1, "click", "2025-01-01", "u"), (2, 1, "dwell", "2025-01-02", "u"))))
    create_summary(warehouse)
    untouched = {f for f in read_summary(warehouse).inputFiles() if "2025-01-01" in f}
    more = facts(warehouse, staged(spark, (3, 1, "dwell", "2025-01-02", "v"), (4, 1, "impression", None, "u")))
    refreshed = append_and_summarize(warehouse, more)
    found = {str(r.event_date): (r.events, r.impressions, r.clicks, r.users, r.dwell_seconds) for r in refreshed.collect()}
    assert found == {"2025-01-02": (2, 0, 0, 2, 10.0), "None": (1, 1, 0, 1, 0.0)}
    assert untouched <= set(read_summary(warehouse).inputFiles()) and len(untouched) == 1
    assert summary_is_whole(warehouse)
    assert append_and_summarize(warehouse, more.where("false")).isEmpty()

    # A stop after the facts are stored: the next call catches up, though it brings nothing new.
    late = facts(warehouse, staged(spark, (5, 1, "click", "2025-01-01", "w")))
    with monkeypatch.context() as m:
        m.setattr("adstar.operators.summary.summarize_days", lambda frame: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            append_and_summarize(warehouse, late)
    assert not summary_is_whole(warehouse)
    append_and_summarize(warehouse, late.where("false"))
    assert summary_is_whole(warehouse)
