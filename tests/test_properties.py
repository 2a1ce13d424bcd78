"""Row choice matches a brute-force sort; results do not depend on partitioning or time zone."""

from hypothesis import given, settings
from hypothesis import strategies as st

from adstar.operators.selection import least_row
from adstar.plans import loads, warehouse_reports

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "b", "B", ""])),
              st.one_of(st.none(), st.floats(-2, 2, allow_nan=False)), st.integers(0, 9)),
    min_size=1, max_size=40,
)


def brute_force_least(rows):
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r[1:])
    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values())


@settings(max_examples=40, deadline=None)
@given(rows_strategy)
def test_least_row_is_the_least_with_nulls_last(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string, d double, n int").repartition(3)
    got = sorted(tuple(r) for r in least_row(df, ["k"], ["s", "d", "n"], ["s", "d", "n"]).collect())
    assert got == brute_force_least(rows)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf_small):
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    results = []
    try:
        for partitions, zone in (("8", "UTC"), ("3", "America/New_York"), ("17", "Asia/Kolkata")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((
                _rows(loads.load_fact_events(spark, sf_small)),
                _rows(warehouse_reports.sessionize_user_events(spark, sf_small)),
                _rows(warehouse_reports.banner_unit_day_totals(spark, sf_small)),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
    assert results[0][0] == results[1][0] == results[2][0]
    assert results[0][1] == results[1][1] == results[2][1]
    for a, b in zip(results[0][2], results[1][2]):
        assert a[:5] == b[:5] and abs((a[5] or 0) - (b[5] or 0)) <= 1e-6 * max(1.0, abs(a[5] or 0))
