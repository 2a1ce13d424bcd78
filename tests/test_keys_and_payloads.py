"""Surrogate keys agree with an exported warehouse; payloads parse or are quarantined."""

import os

from pyspark.sql import functions as F

from adstar.functions import banner_key, surrogate_key
from adstar.sources.payloads import explode_payloads, parse_payload, quarantined_payloads
from adstar.sources.tables import Tables


def test_keys_match_the_snapshot(spark, sf_small):
    t = Tables(spark, sf_small)
    assert t.wh_users.where(surrogate_key("user_id") != F.col("user_sk")).count() == 0
    assert t.wh_locations.where(surrogate_key("ip_address") != F.col("location_sk")).count() == 0
    assert t.wh_content.where(surrogate_key("url") != F.col("content_sk")).count() == 0
    assert t.wh_banners.where(banner_key("banner_name", "banner_size") != F.col("banner_sk")).count() == 0


def test_payloads(spark):
    # Made-up payload bodies for the test, including broken ones.
    bodies = [
        ("ok.json", '[{"id": 1114.0, "amount": 12, "sentiment": "-2.50e-01", "extra": true}, {"id": "7", "url": null}]'),
        ("empty_array.json", "[]"),
        ("empty_text.json", ""),
        ("cut.json", '[{"id": "1"}, {"id": '),
        ("object.json", '{"id": "3"}'),
        ("scalars.json", "[1, 2]"),
        ("null_item.json", "[null]"),
    ]
    files = spark.createDataFrame(bodies, "file_name string, body string")
    rows = explode_payloads(files).orderBy("id").collect()
    assert [(r.file_name, r.id, r.amount, r.sentiment, r.url) for r in rows] == [
        ("ok.json", "1114.0", "12", "-2.50e-01", None), ("ok.json", "7", None, None, None),
    ]
    bad = {r.file_name for r in quarantined_payloads(files).collect()}
    assert bad == {"empty_text.json", "cut.json", "object.json", "scalars.json", "null_item.json"}


def test_every_landed_file_is_parsed_or_quarantined(spark, data_root):
    files = Tables(spark, os.path.join(data_root, "odd")).landing_files
    parsed = files.where(parse_payload("body").isNotNull()).select("file_name")
    quarantined = quarantined_payloads(files).select("file_name")
    assert parsed.intersect(quarantined).count() == 0
    assert parsed.union(quarantined).distinct().count() == files.select("file_name").distinct().count()


def _brute_force_reason(body):
    import json
    if body is None or body.strip() == "":
        return "empty"
    try:
        value = json.loads(body)
    except ValueError:
        return "not_a_json_array"
    if not isinstance(value, list):
        return "not_a_json_array"
    if not all(isinstance(v, dict) for v in value):
        return "not_an_array_of_objects"
    return None


def test_landing_quarantine_matches_a_json_parser(spark, data_root):
    from adstar.plans.feed_reports import landing_quarantine

    for folder in ("odd", "sf0.01"):
        tables_dir = os.path.join(data_root, folder)
        files = Tables(spark, tables_dir).landing_files.collect()
        want = sorted((f.file_name, r) for f in files if (r := _brute_force_reason(f.body)) is not None)
        got = sorted(tuple(r) for r in landing_quarantine(spark, tables_dir).collect())
        assert got == want
