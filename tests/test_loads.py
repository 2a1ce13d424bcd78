"""Load scenarios: replays, overlaps, first attributes, strict timestamps, empty batches, repairs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adstar.operators.pipeline import fill_calendar, load_fetches, run_batch
from adstar.schemas import BANNER_FEED, RAW_FIELDS, WAREHOUSE
from adstar.sources.tables import Tables
from adstar.sources.warehouse import LoadError, Warehouse


def fresh_root():
    return tempfile.mkdtemp(prefix="adstar-test-")


def snapshot_warehouse(spark, tables_dir):
    return Warehouse(spark, fresh_root()).restore(Tables(spark, tables_dir).snapshot())


def empty_warehouse(spark):
    wh = Warehouse(spark, fresh_root()).create()
    fill_calendar(wh)
    return wh


def feed(spark, rows):
    """Raw feed rows from dicts of the 14 text fields plus fetch_id; missing fields are null."""
    data = [tuple(r.get(f) for f in RAW_FIELDS) + (r.get("fetch_id", 1), None) for r in rows]
    return spark.createDataFrame(data, BANNER_FEED)


def table_rows(wh, table):
    cols = [f.name for f in WAREHOUSE[table].fields]
    return sorted((tuple(r) for r in wh.read(table).select(*cols).collect()), key=repr)


TARGETS = ("dim_user", "dim_location", "dim_banner", "dim_content", "fact_events")


def test_replay_plan_equals_fetch_by_fetch_load(spark, sf_tiny):
    raw = Tables(spark, sf_tiny).banner_feed
    at_once, one_by_one = snapshot_warehouse(spark, sf_tiny), snapshot_warehouse(spark, sf_tiny)
    m1 = load_fetches(at_once, raw).metrics
    m2 = load_fetches(one_by_one, raw, sequential=True).metrics
    for table in TARGETS:
        assert table_rows(at_once, table) == table_rows(one_by_one, table), table
    assert table_rows(at_once, "staging_raw_events") == table_rows(one_by_one, "staging_raw_events")
    cols = ["fetch_id", "fetched", "staged", "users", "locations", "banners", "contents", "facts"]
    assert sorted(tuple(r) for r in m1.select(*cols).collect()) == sorted(tuple(r) for r in m2.select(*cols).collect())


def test_rerun_inserts_nothing(spark, sf_tiny):
    raw = Tables(spark, sf_tiny).banner_feed
    wh = snapshot_warehouse(spark, sf_tiny)
    load_fetches(wh, raw)
    before = {t: table_rows(wh, t) for t in TARGETS}
    again = load_fetches(wh, raw).metrics
    assert again.agg(*[F.sum(c) for c in ("users", "locations", "banners", "contents", "facts")]).first() == (0, 0, 0, 0, 0)
    assert {t: table_rows(wh, t) for t in TARGETS} == before


def test_first_batch_fixes_attributes_and_keys_stay_unique(spark):
    # Made-up events: one new IP reported with two cities in one fetch, then a third city later.
    rows = [
        {"id": "2", "ip": "192.0.2.1", "country": "usa", "city": "nyc", "issue_date": "2025-01-01 10:00:00", "fetch_id": 1},
        {"id": "1", "ip": "192.0.2.1", "country": "usa", "city": "la", "issue_date": "2025-01-01 11:00:00", "fetch_id": 1},
        {"id": "3", "ip": "192.0.2.1", "country": "uk", "city": "london", "issue_date": "2025-01-02 10:00:00", "fetch_id": 2},
        {"id": "1", "ip": "192.0.2.9", "issue_date": "2025-01-03 10:00:00", "fetch_id": 2},
        {"id": "n/a", "unity_user_id": "u-junk", "fetch_id": 2},
    ]
    wh = empty_warehouse(spark)
    load_fetches(wh, feed(spark, rows))
    locations = table_rows(wh, "dim_location")
    assert [(r[1], r[2], r[3]) for r in locations if r[1] == "192.0.2.1"] == [("192.0.2.1", "United States", "Los Angeles")]
    facts = table_rows(wh, "fact_events")
    assert sorted(r[0] for r in facts) == [1, 2, 3]
    assert [r for r in facts if r[0] == 1][0][1].hour == 11  # the first fetch's copy of id 1
    assert [r[1] for r in table_rows(wh, "dim_user")] == ["u-junk"]  # junk ids still feed dimensions


def test_strict_load_fails_after_dimensions_and_rerun_completes(spark):
    # Made-up events, one with a malformed timestamp.
    bad = [{"id": "10", "unity_user_id": "u-10", "issue_date": "2025-02-30 10:00:00"}]
    good = [{"id": "10", "unity_user_id": "u-10", "issue_date": "2025-02-28 10:00:00"}]
    wh = empty_warehouse(spark)
    raw = feed(spark, bad).drop("fetch_id", "fetched_at")
    with pytest.raises(LoadError) as err:
        run_batch(wh, raw, on_error="fail")
    assert err.value.stage == "fact_events"
    assert [r[1] for r in table_rows(wh, "dim_user")] == ["u-10"]
    assert table_rows(wh, "fact_events") == []
    result = run_batch(wh, feed(spark, good).drop("fetch_id", "fetched_at"), on_error="fail")
    assert result.inserted["fact_events"] == 1 and result.inserted["dim_user"] == 0


def test_lenient_load_keeps_malformed_rows(spark):
    wh = empty_warehouse(spark)
    run_batch(wh, feed(spark, [{"id": "5", "issue_date": "2019-12-31 23:59:59"}, {"id": "6", "issue_date": "bad"}]).drop("fetch_id", "fetched_at"))
    facts = {r[0]: r for r in table_rows(wh, "fact_events")}
    assert facts[5][1] is not None and facts[5][2] is None  # out of calendar: timestamp kept, no day key
    assert facts[6][1] is None and facts[6][11] is None


def test_empty_batch_changes_nothing(spark):
    wh = empty_warehouse(spark)
    run_batch(wh, feed(spark, [{"id": "1", "url": "https://site.example/a"}]).drop("fetch_id", "fetched_at"))
    staged = table_rows(wh, "staging_raw_events")
    assert run_batch(wh, feed(spark, []).drop("fetch_id", "fetched_at")) is None
    assert table_rows(wh, "staging_raw_events") == staged


def test_null_required_key_is_rejected(spark):
    wh = Warehouse(spark, fresh_root()).create()
    rows = spark.createDataFrame([(None, "u-1")], "user_sk bigint, user_id string")
    with pytest.raises(Exception):
        wh.append("dim_user", rows)
    assert table_rows(wh, "dim_user") == []


def test_without_dedupe_keys_repeat_as_loaded_before(spark):
    # Made-up events: a new IP with two cities, and one id staged twice.
    rows = [
        {"id": "1", "ip": "198.51.100.7", "city": "nyc", "issue_date": "2025-01-01 10:00:00"},
        {"id": "2", "ip": "198.51.100.7", "city": "la", "issue_date": "2025-01-01 11:00:00"},
        {"id": "3", "element_id": "a", "issue_date": "2025-01-01 12:00:00"},
        {"id": "3", "element_id": "b", "issue_date": "2025-01-01 12:00:00"},
    ]
    from adstar.operators.cleaning import clean_events
    from adstar.operators.loading import plan_load

    staged = clean_events(feed(spark, rows))
    wh = empty_warehouse(spark)
    deduped = plan_load(staged, wh.tables())
    repeated = plan_load(staged, wh.tables(), dedupe=False)
    assert deduped.dim_location.count() == 1 and repeated.dim_location.count() == 2
    assert deduped.fact_events.count() == 3 and repeated.fact_events.count() == 4


def test_pipeline_over_payload_files(spark):
    from adstar.operators.pipeline import run_pipeline

    folder = tempfile.mkdtemp(prefix="adstar-payloads-")
    # Made-up payloads: one fetch, then an empty one, then a cut-off one.
    with open(os.path.join(folder, "fetch1.json"), "w") as fh:
        fh.write('[{"id": "1", "unity_user_id": "u-1", "issue_date": "2025-01-01 10:00:00"}, {"id": 2}]')
    with open(os.path.join(folder, "fetch2.json"), "w") as fh:
        fh.write("[]")
    with open(os.path.join(folder, "fetch3.json"), "w") as fh:
        fh.write('[{"id": "3"}, {"id":')
    wh = empty_warehouse(spark)
    counts = run_pipeline(wh, os.path.join(folder, "fetch1.json"))
    assert counts["fetched"] == 2 and counts["fact_events"] == 2 and counts["dim_user"] == 1
    staged = table_rows(wh, "staging_raw_events")
    assert run_pipeline(wh, os.path.join(folder, "fetch2.json")) == {"fetched": 0}
    assert table_rows(wh, "staging_raw_events") == staged
    with pytest.raises(LoadError) as err:
        run_pipeline(wh, os.path.join(folder, "fetch3.json"))
    assert err.value.stage == "extract"
    assert table_rows(wh, "staging_raw_events") == staged


def test_fact_files_are_laid_out_by_day_and_sorted_by_keys(spark, sf_small):
    import pyarrow.parquet as pq

    wh = Warehouse(spark, fresh_root()).create()
    wh.append("fact_events", Tables(spark, sf_small).wh_events)
    root = wh.path("fact_events")
    days = [d for d in os.listdir(root) if d.startswith("event_date=")]
    assert days
    for day in days:
        for name in os.listdir(os.path.join(root, day)):
            if not name.endswith(".parquet"):
                continue
            table = pq.ParquetFile(os.path.join(root, day, name)).read(columns=["user_sk", "content_sk", "banner_sk"])
            keys = list(zip(*[table.column(c).to_pylist() for c in ("user_sk", "content_sk", "banner_sk")]))
            # Spark sorts ascending with nulls first.
            as_sortable = [tuple((v is not None, v or 0) for v in k) for k in keys]
            assert as_sortable == sorted(as_sortable), (day, name)
    total = spark.read.parquet(root).count()
    assert total == Tables(spark, sf_small).wh_events.count()
