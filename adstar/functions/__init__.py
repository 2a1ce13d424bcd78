"""Column rules: cleaning, keys and calendar attributes."""

from adstar.functions.calendar import (
    CALENDAR_COLUMNS, CALENDAR_END, CALENDAR_START, calendar_attributes, calendar_rows, date_spine,
)
from adstar.functions.cleaning import (
    CITY_ALIASES, COUNTRY_ALIASES, banner_name, banner_size, category_levels, event_unit,
    micros_between, parse_double, parse_event_timestamp, parse_long, standardize_city, standardize_country,
    strip_whitespace, timestamp_malformed, title_case,
)
from adstar.functions.keys import banner_key, date_key, surrogate_key

__all__ = [
    "CALENDAR_COLUMNS", "CALENDAR_END", "CALENDAR_START", "CITY_ALIASES", "COUNTRY_ALIASES",
    "banner_key", "banner_name", "banner_size", "calendar_attributes", "calendar_rows",
    "category_levels", "date_key", "date_spine", "event_unit", "micros_between", "parse_double",
    "parse_event_timestamp", "parse_long", "standardize_city", "standardize_country",
    "strip_whitespace", "surrogate_key", "timestamp_malformed", "title_case",
]
