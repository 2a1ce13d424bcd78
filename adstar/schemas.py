"""Typed schemas of the feed, the staging table and the star schema.

Every read passes one of these; nothing is inferred.
"""

from pyspark.sql import types as T

# The 14 fields of one event object as the event API sends them, in this order.
RAW_FIELDS = (
    "id", "url", "element_id", "event", "amount", "sentiment", "unity_user_id",
    "entities", "ip", "country", "city", "issue_date", "banner_id", "category",
)

RAW_EVENT = T.StructType([T.StructField(name, T.StringType()) for name in RAW_FIELDS])

# Raw events as stored per fetch of the event API.
BANNER_FEED = T.StructType(
    list(RAW_EVENT.fields)
    + [T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType())]
)

FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

LANDING_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The cleaned batch: one row per raw event, in this column order.
STAGING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("element_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("unity_user_id", T.StringType()),
    T.StructField("entities", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("issue_date", T.StringType()),
    T.StructField("banner_name", T.StringType()),
    T.StructField("banner_size", T.StringType()),
    T.StructField("unit_name", T.StringType()),
    T.StructField("unit_value", T.DoubleType()),
    T.StructField("category_l1", T.StringType()),
    T.StructField("category_l2", T.StringType()),
    T.StructField("category_l3", T.StringType()),
])
STAGING_COLUMNS = tuple(f.name for f in STAGING.fields)

DIM_USER = T.StructType([
    T.StructField("user_sk", T.LongType(), False),
    T.StructField("user_id", T.StringType()),
])

DIM_LOCATION = T.StructType([
    T.StructField("location_sk", T.LongType(), False),
    T.StructField("ip_address", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
])

DIM_BANNER = T.StructType([
    T.StructField("banner_sk", T.LongType(), False),
    T.StructField("banner_name", T.StringType()),
    T.StructField("banner_size", T.StringType()),
])

DIM_CONTENT = T.StructType([
    T.StructField("content_sk", T.LongType(), False),
    T.StructField("url", T.StringType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("entities", T.StringType()),
    T.StructField("category_l1", T.StringType()),
    T.StructField("category_l2", T.StringType()),
    T.StructField("category_l3", T.StringType()),
])

DIM_TIME = T.StructType([
    T.StructField("time_sk", T.LongType(), False),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.LongType()),
    T.StructField("quarter", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day", T.LongType()),
    T.StructField("day_of_week", T.LongType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])

# Fact rows; event_date (the day of event_timestamp) is the storage partition.
FACT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("time_sk", T.LongType()),
    T.StructField("user_sk", T.LongType()),
    T.StructField("content_sk", T.LongType()),
    T.StructField("banner_sk", T.LongType()),
    T.StructField("location_sk", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("element_id", T.StringType()),
    T.StructField("unit_name", T.StringType()),
    T.StructField("unit_value", T.DoubleType()),
    T.StructField("event_date", T.DateType()),
])
FACT_COLUMNS = tuple(f.name for f in FACT_EVENTS.fields)

# The key column of each table that must never hold a null.
REQUIRED_KEYS = {
    "dim_user": "user_sk",
    "dim_location": "location_sk",
    "dim_content": "content_sk",
    "dim_banner": "banner_sk",
    "dim_time": "time_sk",
    "fact_events": "event_id",
}

# Snapshot schemas are the star schema under the names of an exported warehouse.
SNAPSHOT = {
    "wh_users": DIM_USER,
    "wh_locations": DIM_LOCATION,
    "wh_content": DIM_CONTENT,
    "wh_banners": DIM_BANNER,
    "wh_calendar": DIM_TIME,
    "wh_events": FACT_EVENTS,
}

# Warehouse table each snapshot table restores into.
SNAPSHOT_TO_WAREHOUSE = {
    "wh_users": "dim_user",
    "wh_locations": "dim_location",
    "wh_content": "dim_content",
    "wh_banners": "dim_banner",
    "wh_calendar": "dim_time",
    "wh_events": "fact_events",
}

WAREHOUSE = {
    "staging_raw_events": STAGING,
    "dim_user": DIM_USER,
    "dim_location": DIM_LOCATION,
    "dim_banner": DIM_BANNER,
    "dim_content": DIM_CONTENT,
    "dim_time": DIM_TIME,
    "fact_events": FACT_EVENTS,
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, for reading files that may hold nulls."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
