"""Column rules that turn the raw event text into typed staging values.

Every function maps ``Column -> Column`` with built-in Spark expressions only, so
the whole cleaning step stays in the JVM, runs as one narrow projection and
works the same on batch and streaming frames.  Each rule depends on its own
row alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country aliases, keyed by the lower-cased, stripped text (the cleaning step's fixed list).
COUNTRY_ALIASES = {
    "usa": "United States",
    "u.s.a.": "United States",
    "united states of america": "United States",
    "uk": "United Kingdom",
    "great britain": "United Kingdom",
    "england": "United Kingdom",
    "türkiye": "Turkey",
    "deutschland": "Germany",
    "españa": "Spain",
    "brasil": "Brazil",
    "the netherlands": "Netherlands",
    "south korea": "South Korea",
    "new zealand": "New Zealand",
}

# City aliases, keyed by the lower-cased text with every ASCII space removed, then stripped.
CITY_ALIASES = {
    "newyork": "New York",
    "nyc": "New York",
    "stpetersburg": "Saint Petersburg",
    "frankfurtammain": "Frankfurt",
    "sf": "San Francisco",
    "sanfran": "San Francisco",
    "la": "Los Angeles",
    "losangeles": "Los Angeles",
    "saopaulo": "São Paulo",
}

# Leading or trailing white space in the Unicode sense, plus the ASCII separators
# FS, GS, RS and US, which Python's str.strip also removes.
_EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Letters that have case: lower, upper or title case.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASED_OR_NOT_RUNS = rf"([{_CASED}]+|[^{_CASED}]+)"

_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A decimal number without exponent whose fraction, if any, is all zeros.
_INTEGRAL_TEXT = r"^[+-]?(\d+\.?0*|\.0+)\z"
_FLOAT_TEXT = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\z"
_TIMESTAMP_TEXT = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    literal_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(literal_map, key)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces and line breaks included."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def event_unit(event: Column | str) -> Column:
    """Unit of an event's amount: exactly 'dwell' is seconds, 'scroll' pixels, anything else a count."""
    e = _col(event)
    return F.when(e == "dwell", F.lit("seconds")).when(e == "scroll", F.lit("pixels")).otherwise(F.lit("count"))


def banner_size(banner_id: Column | str) -> Column:
    """First ``<digits>x<digits>`` anywhere in the banner id (ASCII digits, lower-case x), else null."""
    return F.regexp_substr(_col(banner_id), F.lit(r"\d+x\d+"))


def banner_name(banner_id: Column | str) -> Column:
    """The banner id without a trailing ``_<digits>x<digits>``; unchanged when the size is not last."""
    return F.regexp_replace(_col(banner_id), r"_\d+x\d+\z", "")


def category_levels(category: Column | str) -> tuple[Column, Column, Column]:
    """First three levels of a '/'-separated path after stripping outer slashes.

    Missing levels are null; an empty level between two slashes stays ''.
    """
    parts = F.split(F.btrim(_col(category), F.lit("/")), "/")
    return tuple(F.get(parts, i) for i in range(3))


def title_case(text: Column | str) -> Column:
    """Title-case every maximal run of cased letters: first letter upper, the rest lower.

    Everything else (digits, punctuation, letters without case) is unchanged, so
    'guinea-bissau' becomes 'Guinea-Bissau' and '3rd st' becomes '3Rd St'.
    """
    runs = F.regexp_extract_all(_col(text), F.lit(_CASED_OR_NOT_RUNS), 1)
    titled = F.transform(runs, lambda w: F.when(w.rlike(f"^[{_CASED}]"), F.initcap(w)).otherwise(w))
    return F.array_join(titled, "")


def standardize_country(country: Column | str) -> Column:
    """Country alias of the lower-cased, stripped text, else the original text title-cased."""
    c = _col(country)
    key = strip_whitespace(F.lower(c))
    return F.coalesce(_lookup(COUNTRY_ALIASES, key), title_case(c))


def standardize_city(city: Column | str) -> Column:
    """City alias of the lower-cased text without ASCII spaces, stripped; else title case."""
    c = _col(city)
    key = strip_whitespace(F.translate(F.lower(c), " ", ""))
    return F.coalesce(_lookup(CITY_ALIASES, key), title_case(c))


def parse_long(text: Column | str) -> Column:
    """Lenient 64-bit integer: a decimal number whose exact value is whole and in range.

    ' 12 ', '12.0' and '1e3' give 12, 12 and 1000; '12.5', '5e-20', '0x1F', '' and overflow
    give null.  The number is read from its digits and exponent, so no value is ever rounded.
    """
    s = strip_whitespace(text)
    integral = s.rlike(_INTEGRAL_TEXT)
    digits = F.regexp_extract(s, r"^([+-]?\d*)", 1)
    whole = F.when(digits.rlike(r"\d"), digits).otherwise(F.lit("0")).try_cast("bigint")
    # Anything else is core * 10 ** power, where core has no zeros at either end.
    mantissa = F.regexp_replace(F.regexp_extract(s, r"^[+-]?([\d.]*)", 1), r"\.", "")
    core = F.regexp_replace(mantissa, "^0+|0+$", "")
    zeros = F.length(F.regexp_extract(mantissa, "(0*)$", 1))
    fraction = F.length(F.regexp_extract(s, r"\.(\d*)", 1))
    power = F.coalesce(F.regexp_extract(s, "[eE](.*)$", 1).try_cast("bigint"), F.when(~s.rlike("[eE]"), F.lit(0))) - fraction + zeros
    written = F.concat(F.regexp_extract(s, "^(-?)", 1), core, F.repeat(F.lit("0"), F.least(power, F.lit(20)).cast("int")))
    other = F.when(core == "", F.lit(0)).when(power >= 0, written.try_cast("bigint"))
    return F.when(integral, whole).when(s.rlike(_DECIMAL_TEXT), other)


def parse_double(text: Column | str) -> Column:
    """Lenient double: a decimal number or inf/infinity, after trimming; else null, never NaN."""
    s = strip_whitespace(text)
    return F.when(s.rlike(_FLOAT_TEXT), s.try_cast("double"))


def parse_event_timestamp(text: Column | str) -> Column:
    """Zone-free timestamp of 'Y-M-D h:m:s[.fraction]' text naming a real time, else null.

    Independent of the session time zone; fractions are truncated to microseconds.
    """
    s = _col(text)
    return F.when(s.rlike(_TIMESTAMP_TEXT), s.try_cast("timestamp_ntz"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one zone-free timestamp to another, whatever the session's time zone."""
    gap = _col(end) - _col(start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    seconds = (part("DAY").cast("bigint") * 24 + part("HOUR")) * 3600 + part("MINUTE") * 60
    return seconds * 1_000_000 + (part("SECOND") * 1_000_000).cast("bigint")


def timestamp_malformed(text: Column | str) -> Column:
    """True when the text is present but not a well-formed event timestamp."""
    s = _col(text)
    return s.isNotNull() & parse_event_timestamp(s).isNull()
