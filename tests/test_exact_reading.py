"""Payloads, ids and times are read exactly; all rows here are made up for the tests."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adstar.functions import micros_between, parse_long
from adstar.operators.selection import least_row
from adstar.plans.warehouse_reports import sessions
from adstar.sources.payloads import explode_payloads, json_feed_scan, quarantined_payloads
from adstar.sources.tables import Tables, stream_table
from adstar.streaming.landing import deduped_events, stream_dedupe_events


@pytest.mark.parametrize("text, value", [
    (" 12 ", 12), ("12.0", 12), ("1e3", 1000), ("1.0000000000000000001", None), ("5e-20", None), ("0e50", 0),
    ("0e99999999999999999999", 0), ("1e99999999999999999999", None), ("-1.20e1", -12), ("12000e-3", 12), ("12.5", None),
    ("9223372036854775807", 2**63 - 1), ("9223372036854775808", None), ("-9.223372036854775808e18", -(2**63)), (".5e1", 5), ("0x1F", None), ("", None),
])
def test_ids_are_never_rounded(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse_long("t")).first()[0] == value


def test_payload_numbers_keep_their_text(spark):
    body = '[{"id": 1.20, "amount": 1e3, "sentiment": -0.00001, "url": "a \\"7\\" 8, 9", "event": "5"}, {"id": 12345678901234567890.5}]'
    rows = explode_payloads(spark.createDataFrame([("f", body)], "file_name string, body string")).collect()
    assert [rows[0][c] for c in ("id", "amount", "sentiment", "url", "event")] == ["1.20", "1e3", "-0.00001", 'a "7" 8, 9', "5"]
    assert rows[1].id == "12345678901234567890.5"


@pytest.mark.parametrize("body", ['[{"id": "1"}] junk', "[{'id': '1'}]", '[{"id":"1"}][{"id":"2"}]', '{"id": "1"}', '[1]', '[{"id": "1"', "", None, "[{}, null]"])
def test_other_bodies_are_quarantined_whole(spark, body):
    files = spark.createDataFrame([("f", body)], "file_name string, body string")
    assert explode_payloads(files).count() == 0
    assert quarantined_payloads(files).count() == 1


def test_scan_fails_on_a_malformed_payload(spark):
    folder = tempfile.mkdtemp(prefix="adstar-payloads-")
    for name, body in (("good.json", '[{"id": 7}]'), ("cut.json", '[{"id": ')):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    assert [r.id for r in json_feed_scan(spark, f"{folder}/good.json").collect()] == ["7"]
    with pytest.raises(Exception, match="cut.json"):
        json_feed_scan(spark, folder).collect()


def test_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # the clocks went forward at 02:00 on this day
        times = ["2025-03-09 01:59:00", "2025-03-09 02:20:00", "2025-03-09 03:10:00", "2025-03-09 03:30:00.5"]
        rows = spark.createDataFrame([(1, t) for t in times], "user_sk bigint, t string").select("user_sk", F.col("t").cast("timestamp_ntz").alias("event_timestamp"))
        assert sorted(r.events for r in sessions(rows).collect()) == [2, 2]
        gap = rows.agg(micros_between(F.min("event_timestamp"), F.max("event_timestamp")), micros_between(F.max("event_timestamp"), F.min("event_timestamp"))).first()
        assert tuple(gap) == (5_460_500_000, -5_460_500_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_row_choice_packs_each_column_once(spark):
    chosen = least_row(spark.createDataFrame([(1, 2, 3)], "k int, a int, b int"), ["k"], ["a"], ["a", "b"])
    assert [tuple(r) for r in chosen.collect()] == [(1, 2, 3)]
    assert "_p_a" not in chosen._jdf.queryExecution().toString()


def test_feed_reads_have_no_exchange(spark, sf_tiny):
    assert "Exchange" not in Tables(spark, sf_tiny).banner_feed._jdf.queryExecution().executedPlan().toString()


def test_new_checkpoint_and_repeated_batch_emit_no_id_twice(spark):
    folder, out = tempfile.mkdtemp(prefix="adstar-landing-"), tempfile.mkdtemp(prefix="adstar-ids-")
    first, second = (tempfile.mkdtemp(prefix="adstar-progress-") for _ in range(2))

    def land(name, *ids):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(json.dumps([{"id": i} for i in ids]))

    land("a b+c.json", 1, 2)
    stream_dedupe_events(spark, folder, out, first).awaitTermination()
    # The stop that comes after a batch is written and before it is noted as done: the batch runs again.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(first, "commits", name))
    stream_dedupe_events(spark, folder, out, first).awaitTermination()
    assert sorted(map(tuple, deduped_events(spark, out).collect())) == [(1, "a b+c.json", 1), (2, "a b+c.json", 1)]
    land("later.json", 2, 3)
    stream_dedupe_events(spark, folder, out, second).awaitTermination()
    got = {r.id: (r.first_file, r.copies) for r in deduped_events(spark, out).collect()}
    assert got == {1: ("a b+c.json", 2), 2: ("a b+c.json", 3), 3: ("later.json", 1)}


def test_a_table_can_be_streamed(spark, sf_tiny):
    assert stream_table(spark, sf_tiny, "landing_files").isStreaming
