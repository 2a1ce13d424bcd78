"""Queries without reference SQL, checked against exact brute-force answers."""

import json
import math
import os

import pytest

from adstar.plans.feed_reports import payload_parse
from adstar.plans.warehouse_reports import approx_daily_users, approx_dwell_quantiles
from adstar.schemas import RAW_FIELDS
from adstar.sources.tables import Tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_daily_users_within_five_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    facts = Tables(spark, tables_dir).wh_events.select("event_date", "user_sk").collect()
    exact, events = {}, {}
    for r in facts:
        if r.event_date is None:
            continue
        events[r.event_date] = events.get(r.event_date, 0) + 1
        exact.setdefault(r.event_date, set())
        if r.user_sk is not None:
            exact[r.event_date].add(r.user_sk)
    got = {r.event_date: r for r in approx_daily_users(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert got[day].events == events[day]
        assert abs(got[day].users_approx - len(users)) <= 0.05 * len(users)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_dwell_quantiles_ranks(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    groups = {}
    for r in Tables(spark, tables_dir).wh_events.select("banner_sk", "unit_name", "unit_value").collect():
        if r.unit_name == "seconds" and r.unit_value is not None and r.banner_sk is not None:
            groups.setdefault(r.banner_sk, []).append(r.unit_value)
    got = {r.banner_sk: r for r in approx_dwell_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, value in ((0.5, got[key].p50), (0.95, got[key].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return v


def _brute_force_rows(files):
    rows = []
    for f in files:
        try:
            value = json.loads(f.body, parse_float=str, parse_int=str) if f.body else None
        except ValueError:
            continue
        if not isinstance(value, list) or not all(isinstance(o, dict) for o in value):
            continue
        for obj in value:
            rows.append((f.file_name, *[_as_text(obj.get(k)) for k in RAW_FIELDS]))
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_payload_parse_matches_a_json_parser(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = sorted(_brute_force_rows(Tables(spark, tables_dir).landing_files.collect()), key=repr)
    got = sorted((tuple(r) for r in payload_parse(spark, tables_dir).collect()), key=repr)
    assert got == want
