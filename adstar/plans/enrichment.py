"""Jobs that add to the warehouse what its insert-only loads leave out, and views for its users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.functions import calendar_rows, date_key, micros_between, parse_event_timestamp
from adstar.operators.cleaning import clean_events
from adstar.operators.joins import hot_keys, lookup
from adstar.operators.selection import least_row
from adstar.plans import duckdb_rules as R
from adstar.plans.loads import extended_warehouse
from adstar.schemas import FACT_COLUMNS
from adstar.session import scratch_dir
from adstar.sources.tables import Tables
from adstar.sources.warehouse import Warehouse


def _missing_days(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar rows for the dates in ``days`` (column ``date``) that the calendar lacks."""
    stored = calendar.select(F.col("time_sk").alias("_have"))
    new = calendar_rows(days.where("date is not null").distinct())
    return new.join(stored, F.col("time_sk") == F.col("_have"), "left_anti")


def add_event_days(warehouse: Warehouse, feed: DataFrame) -> int:
    """Append calendar rows for the event days of the feed that the warehouse's calendar lacks; how many.

    Run before facts are loaded, so that facts of new days get a day key.  Repeating it adds nothing.
    """
    days = feed.select(F.to_date(parse_event_timestamp("issue_date")).alias("date"))
    return warehouse.append("dim_time", _missing_days(days, warehouse.read("dim_time")))


def load_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar rows added for event days of the feed that the stored calendar lacks."""
    wh = extended_warehouse(spark, tables_dir, "load_dim_time")
    add_event_days(wh, Tables(spark, tables_dir).banner_feed)
    return wh.added("dim_time")


def time_key_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that were loaded before the calendar held their day, with the day key they lack.

    The days go into the calendar first.  Then the fact days concerned are rewritten; facts of other
    days are not touched.
    """
    t = Tables(spark, tables_dir)
    lacking = F.col("time_sk").isNull() & F.col("event_timestamp").isNotNull()
    wh = Warehouse(spark, scratch_dir(spark, "time_key_backfill"), {"dim_time": t.wh_calendar}).create()
    broken = t.wh_events.where(lacking)
    wh.append("dim_time", _missing_days(broken.select(F.to_date("event_timestamp").alias("date")), t.wh_calendar))
    days = F.broadcast(broken.select(F.col("event_date").alias("_day")).distinct())
    concerned = t.wh_events.join(days, F.col("event_date").eqNullSafe(F.col("_day")), "left_semi")
    repaired = F.when(lacking, date_key(F.to_date("event_timestamp"))).otherwise(F.col("time_sk"))
    wh.append_facts(concerned.withColumn("time_sk", repaired))
    return broken.withColumn("time_sk", repaired).select(*FACT_COLUMNS)


def with_attributes(t: Tables) -> DataFrame:
    """All facts with the attributes of their dimension rows.

    A dimension key that is stored more than once gives its least row, so no fact is multiplied.
    """
    attributes = {
        "user_sk": (t.wh_users, ["user_id"]),
        "location_sk": (t.wh_locations, ["ip_address", "country", "city"]),
        "banner_sk": (t.wh_banners, ["banner_name", "banner_size"]),
        "content_sk": (t.wh_content, ["url", "sentiment", "entities", "category_l1", "category_l2", "category_l3"]),
        "time_sk": (t.wh_calendar, ["year", "quarter", "month", "day_name", "is_weekend"]),
    }
    wide, hot = t.wh_events, hot_keys(t.wh_events, {key: [key] for key in attributes})
    for key, (table, columns) in attributes.items():
        wide = lookup(wide, {key: key}, least_row(table, [key], columns, columns), columns, ["event_id"], hot[key])
    wide = wide.drop(*attributes)
    facts = ["event_id", "event_timestamp", "event_date", "event_name", "element_id", "unit_name", "unit_value"]
    return wide.select(*facts, *[c for c in wide.columns if c not in facts])


def flat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All facts with the attributes of their dimension rows, as one wide table stored by day."""
    wide, path = with_attributes(Tables(spark, tables_dir)), scratch_dir(spark, "flat_events")
    wide.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return spark.read.schema(wide.schema).parquet(path).select(*wide.columns)


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click with the last impression of the same banner that the same user saw before it."""
    return attributed_clicks(Tables(spark, tables_dir).wh_events)


def attributed_clicks(facts: DataFrame) -> DataFrame:
    """The clicks among ``facts``, each with the last impression of its banner that its user saw before.

    Clicks and impressions are ordered together within user, banner and day; what a day starts with
    is carried over from the days before, of which there is one row each.
    """
    events = facts.where("event_name in ('click', 'impression')")
    clicks = F.col("event_name") == "click"
    columns = ["event_id", "user_sk", "banner_sk", F.col("event_timestamp").alias("at"), clicks.alias("is_click")]
    known = F.col("user_sk").isNotNull() & F.col("banner_sk").isNotNull() & F.col("event_timestamp").isNotNull()
    own = events.where(known).select(*columns, F.to_date("event_timestamp").alias("day"))
    seen = F.when(~F.col("is_click"), F.col("at"))
    days = own.groupBy("user_sk", "banner_sk", "day").agg(F.max(seen).alias("last"))
    earlier = Window.partitionBy("user_sk", "banner_sk").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("user_sk").alias("_u"), F.col("banner_sk").alias("_b"), F.col("day").alias("_d"), F.max("last").over(earlier).alias("before"))
    # The default frame takes in all rows of the same moment.
    today = Window.partitionBy("user_sk", "banner_sk", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = own.withColumn("today", F.max(seen).over(today)).where("is_click")
    traced = own.join(days, (F.col("user_sk") == F.col("_u")) & (F.col("banner_sk") == F.col("_b")) & (F.col("day") == F.col("_d")), "left")
    traced = traced.withColumn("impression_at", F.coalesce("today", "before"))
    bare = events.where(clicks & ~known).select(*columns).withColumn("impression_at", F.lit(None).cast("timestamp_ntz"))
    out = traced.select(*bare.columns).union(bare)
    return out.select("event_id", "user_sk", "banner_sk", F.col("at").alias("clicked_at"), "impression_at", (micros_between("impression_at", "at") / 1e6).alias("wait_seconds"))


def location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each IP address's country and city over the fetches that reported it."""
    rows = clean_events(Tables(spark, tables_dir).banner_feed, keep=("fetch_id",)).where("ip is not null")
    places = least_row(rows, ["ip", "fetch_id"], ["id", "country", "city"], ["country", "city"])
    by_fetch = Window.partitionBy("ip").orderBy("fetch_id")
    place = F.struct("country", "city")
    starts = F.lag("fetch_id").over(by_fetch).isNull() | ~place.eqNullSafe(F.lag(place).over(by_fetch))
    versions = places.withColumn("_starts", starts.cast("bigint")).withColumn("version", F.sum("_starts").over(by_fetch))
    out = versions.groupBy("ip", "version").agg(
        F.first("country").alias("country"), F.first("city").alias("city"), F.min("fetch_id").alias("first_fetch"), F.max("fetch_id").alias("last_fetch"),
    )
    out = out.withColumn("is_current", F.col("version") == F.max("version").over(Window.partitionBy("ip")))
    return out.withColumnRenamed("ip", "ip_address")


# -- reference SQL (DuckDB, over the same tables registered as views) ----------------------

LOAD_DIM_TIME_SQL = f"""
SELECT {R.calendar_columns('d')} FROM (
  SELECT DISTINCT CAST({R.parse_ts('issue_date')} AS DATE) AS d FROM banner_feed
) WHERE d IS NOT NULL AND {R.date_key('d')} NOT IN (SELECT time_sk FROM wh_calendar)
"""

TIME_KEY_BACKFILL_SQL = f"""
SELECT * REPLACE ({R.date_key('CAST(event_timestamp AS DATE)')} AS time_sk) FROM wh_events
WHERE time_sk IS NULL AND event_timestamp IS NOT NULL
"""

CLICK_ATTRIBUTION_SQL = """
SELECT event_id, user_sk, banner_sk, clicked_at, impression_at,
       epoch_us(clicked_at - impression_at) / 1e6 AS wait_seconds
FROM (
  SELECT c.event_id, c.user_sk, c.banner_sk, c.event_timestamp AS clicked_at,
         (SELECT max(i.event_timestamp) FROM wh_events i WHERE i.event_name = 'impression' AND i.user_sk = c.user_sk
            AND i.banner_sk = c.banner_sk AND i.event_timestamp <= c.event_timestamp) AS impression_at
  FROM wh_events c WHERE c.event_name = 'click'
)
"""


def _least(table: str, key: str, columns: str) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns.split(", "))
    return f"(SELECT {key}, {columns} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS n FROM {table}) WHERE n = 1)"


FLAT_EVENTS_SQL = f"""
SELECT event_id, event_timestamp, event_date, event_name, element_id, unit_name, unit_value, user_id,
       ip_address, country, city, banner_name, banner_size, url, sentiment, entities,
       category_l1, category_l2, category_l3, year, quarter, month, day_name, is_weekend
FROM wh_events
LEFT JOIN {_least('wh_users', 'user_sk', 'user_id')} USING (user_sk)
LEFT JOIN {_least('wh_locations', 'location_sk', 'ip_address, country, city')} USING (location_sk)
LEFT JOIN {_least('wh_banners', 'banner_sk', 'banner_name, banner_size')} USING (banner_sk)
LEFT JOIN {_least('wh_content', 'content_sk', 'url, sentiment, entities, category_l1, category_l2, category_l3')} USING (content_sk)
LEFT JOIN {_least('wh_calendar', 'time_sk', 'year, quarter, month, day_name, is_weekend')} USING (time_sk)
"""

LOCATION_HISTORY_SQL = f"""
WITH p AS (
  SELECT ip, fetch_id, country, city FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, fetch_id ORDER BY id ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST) AS n
    FROM ({R.CLEAN_FEED}) WHERE ip IS NOT NULL
  ) WHERE n = 1
), s AS (
  SELECT *, CASE WHEN lag(fetch_id) OVER w IS NULL OR country IS DISTINCT FROM lag(country) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w THEN 1 ELSE 0 END AS starts
  FROM p WINDOW w AS (PARTITION BY ip ORDER BY fetch_id)
), v AS (SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY fetch_id) AS version FROM s)
SELECT ip AS ip_address, CAST(version AS BIGINT) AS version, min(country) AS country, min(city) AS city,
       min(fetch_id) AS first_fetch, max(fetch_id) AS last_fetch,
       version = max(version) OVER (PARTITION BY ip) AS is_current
FROM v GROUP BY ip, version
"""
