"""The cleaning and key rules written as DuckDB SQL expressions.

They let the reference SQL of each report state independently what the Spark
jobs must return, on the same tables registered as DuckDB views.
"""

from __future__ import annotations

from adstar.functions.cleaning import CITY_ALIASES, COUNTRY_ALIASES
from adstar.schemas import STAGING_COLUMNS

# Unicode white space plus the ASCII separators FS, GS, RS and US (RE2 has no Unicode \s).
_WS = r"[\s\x{0B}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(x: str) -> str:
    runs = f"regexp_extract_all({x}, '([{_CASED}]+|[^{_CASED}]+)')"
    fix = f"lambda w: CASE WHEN regexp_matches(w, '^[{_CASED}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END"
    return f"array_to_string(list_transform({runs}, {fix}), '')"


def _aliases(key: str, mapping: dict[str, str], fallback: str) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in mapping.items())
    return f"CASE {key} {whens} ELSE {fallback} END"


def country(x: str) -> str:
    return _aliases(strip(f"lower({x})"), COUNTRY_ALIASES, title(x))


def city(x: str) -> str:
    return _aliases(strip(f"replace(lower({x}), ' ', '')"), CITY_ALIASES, title(x))


def parse_long(x: str) -> str:
    s = strip(x)
    d = f"try_cast({s} AS DECIMAL(38,10))"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"AND {d} = floor({d}) THEN try_cast({d} AS BIGINT) END"
    )


def parse_double(x: str) -> str:
    s = strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|(?i:inf|infinity))') "
        f"THEN try_cast({s} AS DOUBLE) END"
    )


def parse_ts(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}(\\.\\d+)?') "
        f"THEN try_cast({x} AS TIMESTAMP) END"
    )


def malformed(x: str) -> str:
    return f"({x} IS NOT NULL AND ({parse_ts(x)}) IS NULL)"


def banner_size(x: str) -> str:
    return f"nullif(regexp_extract({x}, '\\d+x\\d+'), '')"


def banner_name(x: str) -> str:
    return f"regexp_replace({x}, '_\\d+x\\d+$', '')"


def category(x: str, level: int) -> str:
    return f"string_split(trim({x}, '/'), '/')[{level}]"


def unit(x: str) -> str:
    return f"CASE WHEN {x} = 'dwell' THEN 'seconds' WHEN {x} = 'scroll' THEN 'pixels' ELSE 'count' END"


def sk(x: str) -> str:
    h = f"('0x' || substr(md5({x}), 1, 16))::UBIGINT::HUGEINT"
    return f"CAST(CASE WHEN {h} >= 9223372036854775808 THEN {h} - 18446744073709551616 ELSE {h} END AS BIGINT)"


def banner_sk(name: str, size: str) -> str:
    return sk(f"({name} || '|' || coalesce({size}, ''))")


def date_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS BIGINT)"


def calendar_columns(d: str) -> str:
    return (
        f"{date_key(d)} AS time_sk, {d} AS date, CAST(year({d}) AS BIGINT) AS year, "
        f"CAST(quarter({d}) AS BIGINT) AS quarter, CAST(month({d}) AS BIGINT) AS month, "
        f"monthname({d}) AS month_name, CAST(day({d}) AS BIGINT) AS day, "
        f"CAST(dayofweek({d}) + 1 AS BIGINT) AS day_of_week, dayname({d}) AS day_name, "
        f"dayofweek({d}) IN (0, 6) AS is_weekend"
    )


def clean_columns(src: str = "") -> str:
    """The 18 staging columns over a relation with the 14 raw fields."""
    p = f"{src}." if src else ""
    return ", ".join([
        f"{parse_long(p + 'id')} AS id",
        f"{p}url AS url", f"{p}element_id AS element_id", f"{p}event AS event",
        f"{parse_double(p + 'sentiment')} AS sentiment",
        f"{p}unity_user_id AS unity_user_id", f"{p}entities AS entities", f"{p}ip AS ip",
        f"{country(p + 'country')} AS country", f"{city(p + 'city')} AS city",
        f"{p}issue_date AS issue_date",
        f"{banner_name(p + 'banner_id')} AS banner_name", f"{banner_size(p + 'banner_id')} AS banner_size",
        f"{unit(p + 'event')} AS unit_name", f"{parse_double(p + 'amount')} AS unit_value",
        f"{category(p + 'category', 1)} AS category_l1",
        f"{category(p + 'category', 2)} AS category_l2",
        f"{category(p + 'category', 3)} AS category_l3",
    ])


# The cleaned feed with its fetch id, as a relation for WITH clauses.
CLEAN_FEED = f"SELECT {clean_columns()}, fetch_id FROM banner_feed"

# Staging columns after issue_date in the order that decides between copies of one id.
FACT_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ("issue_date", *[c for c in STAGING_COLUMNS if c not in ("id", "issue_date")]))


def one_row_per_key(table: str, key: str, columns: list[str]) -> str:
    """The least row per key of a dimension, other columns ascending with nulls last."""
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != key)
    cols = ", ".join(columns)
    return (
        f"(SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn "
        f"FROM {table} WHERE {key} IS NOT NULL) WHERE _rn = 1)"
    )


BANNERS = one_row_per_key("wh_banners", "banner_sk", ["banner_sk", "banner_name", "banner_size"])
LOCATIONS = one_row_per_key("wh_locations", "location_sk", ["location_sk", "ip_address", "country", "city"])
CONTENTS = one_row_per_key(
    "wh_content", "content_sk",
    ["content_sk", "url", "sentiment", "entities", "category_l1", "category_l2", "category_l3"],
)
CALENDAR = one_row_per_key(
    "wh_calendar", "time_sk",
    ["time_sk", "date", "year", "quarter", "month", "month_name", "day", "day_of_week", "day_name", "is_weekend"],
)


def fact_select(chosen: str, time_sk: str) -> str:
    """Fact columns from chosen staged rows ``chosen`` (alias s)."""
    ts = parse_ts("s.issue_date")
    return (
        f"SELECT s.id AS event_id, {ts} AS event_timestamp, {time_sk} AS time_sk, "
        f"{sk('s.unity_user_id')} AS user_sk, {sk('s.url')} AS content_sk, "
        f"{banner_sk('s.banner_name', 's.banner_size')} AS banner_sk, {sk('s.ip')} AS location_sk, "
        f"s.event AS event_name, s.element_id, s.unit_name, s.unit_value, CAST({ts} AS DATE) AS event_date "
        f"FROM {chosen} s"
    )


def calendar_time_sk(ts_expr: str) -> str:
    return f"(SELECT max(c.time_sk) FROM wh_calendar c WHERE c.time_sk = {date_key(f'CAST({ts_expr} AS DATE)')})"
