"""Column rules on small rows built here, odd ones included."""

import datetime as dt
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adstar.functions import (
    banner_key, banner_name, banner_size, calendar_attributes, category_levels, date_key, event_unit,
    parse_double, parse_event_timestamp, parse_long, standardize_city, standardize_country,
    surrogate_key, timestamp_malformed, title_case,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.v for r in df.select("i", expr(F.col("s")).alias("v")).orderBy("i").collect()]


def test_event_unit(spark):
    assert one_column(spark, ["dwell", "scroll", "click", "Dwell", " scroll", None], event_unit) == [
        "seconds", "pixels", "count", "count", "count", "count",
    ]


def test_banner_split(spark):
    ids = ["finance_300x600", "plain", "promo_300x250_v2", "a_1x1_728x90", "a_300X250", "_1x1",
           "tech_300x250 ", "summer_promo_３００x２５０", None]
    assert one_column(spark, ids, banner_name) == [
        "finance", "plain", "promo_300x250_v2", "a_1x1", "a_300X250", "", "tech_300x250 ",
        "summer_promo_３００x２５０", None,
    ]
    assert one_column(spark, ids, banner_size) == [
        "300x600", None, "300x250", "1x1", None, "1x1", "300x250", None, None,
    ]


def test_category_levels(spark):
    df = spark.createDataFrame([(x,) for x in ["/a/b/c/d/", "a", "a//c", "/", "", None]], "c string")
    rows = df.select(*category_levels("c")).collect()
    assert [tuple(r) for r in rows] == [
        ("a", "b", "c"), ("a", None, None), ("a", "", "c"), ("", None, None), ("", None, None), (None, None, None),
    ]


def test_title_case(spark):
    texts = ["guinea-bissau", "cote d'ivoire", "3rd st", "McAllen", "ÉVORA", "MÜNCHEN", "東京", "", None]
    assert one_column(spark, texts, title_case) == [
        "Guinea-Bissau", "Cote D'Ivoire", "3Rd St", "Mcallen", "Évora", "München", "東京", "", None,
    ]


def test_countries(spark):
    texts = [" USA ", "\tusa\n", "US", " peru", "", "England", "TÜRKIYE", "the netherlands", None]
    assert one_column(spark, texts, standardize_country) == [
        "United States", "United States", "Us", " Peru", "", "United Kingdom", "Turkey", "Netherlands", None,
    ]


def test_cities(spark):
    texts = ["New  York", "st petersburg", "St. Petersburg", "new york city", "toronto ", "Frankfurt am Main", "LA", None]
    assert one_column(spark, texts, standardize_city) == [
        "New York", "Saint Petersburg", "St. Petersburg", "New York City", "Toronto ", "Frankfurt", "Los Angeles", None,
    ]


def test_every_place_alias(spark):
    countries = {
        "usa": "United States", "u.s.a.": "United States", "united states of america": "United States",
        "uk": "United Kingdom", "great britain": "United Kingdom", "england": "United Kingdom",
        "türkiye": "Turkey", "deutschland": "Germany", "españa": "Spain", "brasil": "Brazil",
        "the netherlands": "Netherlands", "south korea": "South Korea", "new zealand": "New Zealand",
    }
    cities = {
        "new york": "New York", "nyc": "New York", "st petersburg": "Saint Petersburg", "frankfurt am main": "Frankfurt",
        "sf": "San Francisco", "san fran": "San Francisco", "la": "Los Angeles", "los angeles": "Los Angeles", "sao paulo": "São Paulo",
    }
    assert one_column(spark, list(countries), standardize_country) == list(countries.values())
    assert one_column(spark, list(cities), standardize_city) == list(cities.values())


def test_parse_long_cases(spark):
    texts = [" 12 ", "12.0", "1e3", "9007199254740993", "abc", "", "12.5", "99999999999999999999", "0x1F", None]
    assert one_column(spark, texts, parse_long) == [12, 12, 1000, 9007199254740993, None, None, None, None, None, None]


def _exact_long(text):
    s = text.strip()
    import re
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if d != d.to_integral_value() or not (-(2**63) <= d < 2**63):
        return None
    return int(d)


number_text = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.builds(lambda i, f: f"{i}.{f}", st.integers(0, 10**20), st.sampled_from(["0", "00", "5", "000000", "10"])),
    st.builds(lambda m, e: f"{m}e{e}", st.integers(-999, 999), st.integers(-4, 20)),
    st.text(alphabet="0123456789.eE+- x", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_parse_long_matches_exact_decimal(spark, texts):
    assert one_column(spark, texts, parse_long) == [_exact_long(t) for t in texts]


def test_parse_double(spark):
    texts = [".5", "1e3", "inf", "-Infinity", "abc", "NaN", "1d", "0x1p3", "1,000", "12.5.1", " 2 ", "", None]
    got = one_column(spark, texts, parse_double)
    assert got == [0.5, 1000.0, float("inf"), float("-inf"), None, None, None, None, None, None, 2.0, None, None]


def test_timestamps(spark):
    texts = ["2025-08-01 10:00:00.123456789", "2025-3-4 9:05:01", "2025-02-30 10:00:00", "2025-08-01",
             "2025-08-01T10:00:00Z", "", "2025-08-01 10:00:00 ", None]
    assert one_column(spark, texts, parse_event_timestamp) == [
        dt.datetime(2025, 8, 1, 10, 0, 0, 123456), dt.datetime(2025, 3, 4, 9, 5, 1), None, None, None, None, None, None,
    ]
    assert one_column(spark, texts, timestamp_malformed) == [False, False, True, True, True, True, True, False]


def test_timestamp_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one_column(spark, ["2025-03-09 02:30:00"], parse_event_timestamp) == [dt.datetime(2025, 3, 9, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_keys(spark):
    assert one_column(spark, ["u1", "São", None], surrogate_key) == [-1984032596069630074, 6084225055031913806, None]
    df = spark.createDataFrame([("ad", "120x50"), ("ad1", "20x50"), ("x", None)], "n string, s string")
    keys = [r.k for r in df.select(banner_key("n", "s").alias("k")).collect()]
    assert keys[:2] == [-4996319897477742016, -4751575455976438543]
    assert keys[2] == one_column(spark, ["x|"], surrogate_key)[0]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2025, 8, 3),)], "d date")
    rows = df.select(*calendar_attributes(F.col("d"))).collect()
    assert tuple(rows[0]) == (20240229, dt.date(2024, 2, 29), 2024, 1, 2, "February", 29, 5, "Thursday", False)
    assert tuple(rows[1]) == (20250803, dt.date(2025, 8, 3), 2025, 3, 8, "August", 3, 1, "Sunday", True)
    assert df.select(date_key("d").alias("k")).first().k == 20240229


def test_other_hash_keeps_nulls_null(spark):
    assert one_column(spark, ["u1", None], lambda c: surrogate_key(c, F.xxhash64))[1] is None
