"""Sessions agree with a brute-force walk over each user's sorted events."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from adstar.plans.warehouse_reports import sessions

BASE = dt.datetime(2025, 1, 1)


def brute_force(rows):
    out = []
    by_user = {}
    for user, t in rows:
        by_user.setdefault(user, []).append(t)
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > dt.timedelta(minutes=30):
                out.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((user, start, prev, n))
    return sorted(out)


def run(spark, rows):
    df = spark.createDataFrame(rows, "user_sk bigint, event_timestamp timestamp_ntz")
    return sorted(tuple(r) for r in sessions(df).collect())


def test_exact_gap_and_ties(spark):
    rows = [
        (1, BASE), (1, BASE), (1, BASE + dt.timedelta(minutes=30)),
        (1, BASE + dt.timedelta(minutes=60, microseconds=1)),
        (2, BASE + dt.timedelta(hours=5)),
        # A long chain crossing many 30-minute buckets stays one session.
        *[(3, BASE + dt.timedelta(minutes=29 * k)) for k in range(20)],
    ]
    assert run(spark, rows) == brute_force(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 24 * 60)), min_size=1, max_size=80))
def test_matches_brute_force(spark, events):
    rows = [(u, BASE + dt.timedelta(minutes=m)) for u, m in events]
    assert run(spark, rows) == brute_force(rows)
