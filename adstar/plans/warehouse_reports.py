"""Analytics over the star schema: the questions the warehouse exists to answer.

Every fact counts as stored (repeated ids included).  A fact takes dimension
attributes from the row with its key; when a dimension holds a key twice, the
least row (columns in order, ascending, nulls last) applies; a null or
unmatched key gives null attributes, which form their own group.

Plans aggregate the facts by dimension key first and join the dimension to the
aggregate, then roll up by attributes.  The fact table is read once, with only
the columns a report needs; hot keys (a crawler user, a home page) collapse in
the map-side partial aggregation instead of skewing a join; and the join's
fact side is bounded by the number of distinct keys, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.functions import micros_between, strip_whitespace
from adstar.operators.selection import least_row
from adstar.plans import duckdb_rules as R
from adstar.sources.tables import Tables


def one_row_per_key(dim: DataFrame, key: str) -> DataFrame:
    """The least row per key, comparing the other columns in order with nulls last."""
    others = [c for c in dim.columns if c != key]
    return least_row(dim.where(F.col(key).isNotNull()), [key], others, others)


def with_attributes(agg: DataFrame, dim: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Left-join one row per key of ``dim`` to a keyed aggregate, keeping ``attributes``."""
    d = one_row_per_key(dim, key).select(F.col(key).alias("_dk"), *attributes)
    return agg.join(d, F.col(key) == F.col("_dk"), "left").drop("_dk")


# -- acceptance question -------------------------------------------------------------

def totals_by_banner_unit_day(facts: DataFrame, banners: DataFrame, calendar: DataFrame) -> DataFrame:
    """Events and total unit value per banner name, size, unit and day name."""
    per_key = facts.groupBy("banner_sk", "unit_name", "time_sk").agg(
        F.count(F.lit(1)).alias("events"), F.sum("unit_value").alias("total_unit_value"),
    )
    named = with_attributes(per_key, banners, "banner_sk", ["banner_name", "banner_size"])
    named = with_attributes(named, calendar, "time_sk", ["day_name"])
    return named.groupBy("banner_name", "banner_size", "unit_name", "day_name").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("total_unit_value").alias("total_unit_value"),
    )


def banner_unit_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return totals_by_banner_unit_day(t.wh_events, t.wh_banners, t.wh_calendar)


# -- counts over facts alone -----------------------------------------------------------

def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per day and event name (names compared verbatim)."""
    facts = Tables(spark, tables_dir).wh_events
    return facts.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_sk").alias("users"),
    )


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: events, and dwell seconds (0.0 when there are none)."""
    facts = Tables(spark, tables_dir).wh_events.where(F.col("user_sk").isNotNull())
    dwell = F.when(F.col("unit_name") == "seconds", F.col("unit_value"))
    return facts.groupBy("user_sk", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(dwell), F.lit(0.0)).alias("dwell_seconds"),
    )


def element_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per banner key and page element."""
    facts = Tables(spark, tables_dir).wh_events.where(F.col("event_name") == "click")
    return facts.groupBy("banner_sk", "element_id").agg(F.count(F.lit(1)).alias("clicks"))


def scroll_depth_by_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scroll events, deepest and mean scroll in pixels per page."""
    facts = Tables(spark, tables_dir).wh_events.where(
        (F.col("unit_name") == "pixels") & F.col("unit_value").isNotNull() & F.col("content_sk").isNotNull()
    )
    return facts.groupBy("content_sk").agg(
        F.count(F.lit(1)).alias("events"), F.max("unit_value").alias("max_pixels"), F.avg("unit_value").alias("avg_pixels"),
    )


def hourly_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events by weekday name and hour of day of the event time."""
    facts = Tables(spark, tables_dir).wh_events.where(F.col("event_timestamp").isNotNull())
    return facts.groupBy(
        F.date_format(F.to_date("event_timestamp"), "EEEE").alias("day_name"),
        F.hour("event_timestamp").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("events"))


def user_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event time per user, with all of the user's events counted."""
    facts = Tables(spark, tables_dir).wh_events.where(F.col("user_sk").isNotNull())
    per_user = facts.groupBy("user_sk").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )
    return per_user.where(F.col("first_seen").isNotNull())


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and approximate distinct users per day (HyperLogLog++, 1% relative error)."""
    facts = Tables(spark, tables_dir).wh_events.where(F.col("event_date").isNotNull())
    return facts.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_sk", rsd=0.01).cast("double").alias("users_approx"),
    )


def approx_dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of dwell seconds per banner (rank error below 0.1%)."""
    facts = Tables(spark, tables_dir).wh_events.where(
        (F.col("unit_name") == "seconds") & F.col("unit_value").isNotNull() & F.col("banner_sk").isNotNull()
    )
    q = F.percentile_approx("unit_value", [0.5, 0.95], 10000)
    return facts.groupBy("banner_sk").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "banner_sk", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
    )


def top_banners_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three banners with most events each day; ties by banner key."""
    facts = Tables(spark, tables_dir).wh_events.where(F.col("banner_sk").isNotNull() & F.col("event_date").isNotNull())
    per_day = facts.groupBy("event_date", "banner_sk").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("event_date").orderBy(F.col("events").desc(), F.col("banner_sk").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= 3).select("event_date", "rank", "banner_sk", "events")


# -- reports that need dimension attributes ----------------------------------------------

def dwell_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell facts, total and mean seconds per first two category levels of the page."""
    t = Tables(spark, tables_dir)
    facts = t.wh_events.where(F.col("unit_name") == "seconds")
    per_key = facts.groupBy("content_sk").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("unit_value").alias("total"),
        F.count("unit_value").alias("valued"),
    )
    named = with_attributes(per_key, t.wh_content, "content_sk", ["category_l1", "category_l2"])
    out = named.groupBy("category_l1", "category_l2").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("total").alias("total_seconds"),
        F.sum("valued").alias("_valued"),
    )
    return out.select(
        "category_l1", "category_l2", "events", "total_seconds",
        F.when(F.col("_valued") > 0, F.col("total_seconds") / F.col("_valued")).alias("avg_seconds"),
    )


def geo_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct users and clicks per standardized country and city."""
    t = Tables(spark, tables_dir)
    per_pair = t.wh_events.groupBy("location_sk", "user_sk").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "click").alias("clicks"),
    )
    named = with_attributes(per_pair, t.wh_locations, "location_sk", ["country", "city"])
    return named.groupBy("country", "city").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count_distinct("user_sk").alias("users"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )


def banner_size_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate per banner size."""
    t = Tables(spark, tables_dir)
    per_key = t.wh_events.groupBy("banner_sk").agg(
        F.count_if(F.col("event_name") == "impression").alias("impressions"),
        F.count_if(F.col("event_name") == "click").alias("clicks"),
    )
    named = with_attributes(per_key, t.wh_banners, "banner_sk", ["banner_size"])
    out = named.groupBy("banner_size").agg(
        F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicks").cast("bigint").alias("clicks"),
    )
    return out.withColumn(
        "ctr", F.when(F.col("impressions") > 0, F.col("clicks").cast("double") / F.col("impressions")),
    )


def weekend_vs_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and unit totals per weekend flag and unit."""
    t = Tables(spark, tables_dir)
    per_key = t.wh_events.groupBy("time_sk", "unit_name").agg(
        F.count(F.lit(1)).alias("events"), F.sum("unit_value").alias("total_unit_value"),
    )
    named = with_attributes(per_key, t.wh_calendar, "time_sk", ["is_weekend"])
    return named.groupBy("is_weekend", "unit_name").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("total_unit_value").alias("total_unit_value"),
    )


def top_content_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five pages with most events in each top-level category; ties by URL."""
    t = Tables(spark, tables_dir)
    per_key = t.wh_events.where(F.col("content_sk").isNotNull()).groupBy("content_sk").agg(
        F.count(F.lit(1)).alias("events"),
    )
    named = with_attributes(per_key, t.wh_content, "content_sk", ["category_l1", "url"])
    per_url = named.groupBy("category_l1", "url").agg(F.sum("events").cast("bigint").alias("events"))
    w = Window.partitionBy("category_l1").orderBy(F.col("events").desc(), F.col("url").asc_nulls_last())
    ranked = per_url.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= 5).select("category_l1", "rank", "url", "events")


def sentiment_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, clicks and mean dwell per page sentiment band."""
    t = Tables(spark, tables_dir)
    dwell = F.when(F.col("unit_name") == "seconds", F.col("unit_value"))
    per_key = t.wh_events.groupBy("content_sk").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "click").alias("clicks"),
        F.sum(dwell).alias("dwell_total"),
        F.count(dwell).alias("dwell_n"),
    )
    named = with_attributes(per_key, t.wh_content, "content_sk", ["sentiment"])
    s = F.col("sentiment")
    band = (
        F.when(s.isNull(), F.lit("unknown"))
        .when(s < -0.2, F.lit("negative"))
        .when(s > 0.2, F.lit("positive"))
        .otherwise(F.lit("neutral"))
    )
    out = named.groupBy(band.alias("band")).agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("dwell_total").alias("_dt"),
        F.sum("dwell_n").alias("_dn"),
    )
    return out.select("band", "events", "clicks", F.when(F.col("_dn") > 0, F.col("_dt") / F.col("_dn")).alias("avg_dwell"))


def entity_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and pages per entity named in the pages' comma-separated entity lists."""
    t = Tables(spark, tables_dir)
    per_key = t.wh_events.groupBy("content_sk").agg(F.count(F.lit(1)).alias("events"))
    named = with_attributes(per_key, t.wh_content, "content_sk", ["entities"])
    pieces = F.array_distinct(F.filter(
        F.transform(F.split(F.col("entities"), ","), lambda p: strip_whitespace(p)),
        lambda p: p != "",
    ))
    exploded = named.select("content_sk", "events", F.explode(pieces).alias("entity"))
    return exploded.groupBy("entity").agg(
        F.sum("events").cast("bigint").alias("events"), F.count_distinct("content_sk").alias("pages"),
    )


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and unit totals by year, quarter and month, with subtotals and a grand total."""
    t = Tables(spark, tables_dir)
    per_day = t.wh_events.groupBy("time_sk").agg(
        F.count(F.lit(1)).alias("events"), F.sum("unit_value").alias("total"),
    )
    days = one_row_per_key(t.wh_calendar, "time_sk").select(F.col("time_sk").alias("_dk"), "year", "quarter", "month")
    dated = per_day.join(days, F.col("time_sk") == F.col("_dk"), "inner")
    rolled = dated.rollup("year", "quarter", "month").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("total").alias("total_unit_value"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("month"))
        .when(F.col("_g") == 1, F.lit("quarter"))
        .when(F.col("_g") == 3, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "events", "total_unit_value")


# -- user behaviour over time -------------------------------------------------------------

SESSION_GAP_SECONDS = 30 * 60


def sessions(facts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each user's events into sessions broken by gaps of strictly more than ``gap_seconds``.

    Events are grouped into per-user time buckets of one gap length.  The
    event before any event lies in its own bucket or in the previous one (else
    the gap is larger anyway), so every window works on one user-bucket, and
    the carry of the last session start into later buckets runs over one row
    per user-bucket.  No task ever holds all events of a heavy user.
    """
    ev = facts.select("user_sk", F.col("event_timestamp").alias("t")).where(
        F.col("user_sk").isNotNull() & F.col("t").isNotNull()
    )
    # Microseconds since 1970-01-01 of the wall-clock time, independent of the session time zone.
    ev = ev.withColumn("_us", micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "t"))
    gap_us = gap_seconds * 1_000_000
    ev = ev.withColumn("_b", F.floor(F.col("_us") / gap_us))
    last_in_bucket = ev.groupBy("user_sk", "_b").agg(F.max("_us").alias("_last_us"))
    prev_bucket = last_in_bucket.select(
        F.col("user_sk").alias("_pu"), (F.col("_b") + 1).alias("_pb"), F.col("_last_us").alias("_prev_bucket_last"),
    )
    in_bucket = Window.partitionBy("user_sk", "_b").orderBy("_us")
    ev = ev.withColumn("_prev", F.lag("_us").over(in_bucket))
    ev = ev.join(prev_bucket, (F.col("user_sk") == F.col("_pu")) & (F.col("_b") == F.col("_pb")), "left")
    ev = ev.withColumn("_prev", F.coalesce("_prev", "_prev_bucket_last"))
    ev = ev.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > gap_us), F.col("_us")))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_local_start", F.max("_start").over(running))
    starts = ev.groupBy("user_sk", "_b").agg(F.max("_start").alias("_bucket_start"))
    carry_w = Window.partitionBy("user_sk").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = starts.withColumn("_carry", F.max("_bucket_start").over(carry_w)).select(
        F.col("user_sk").alias("_cu"), F.col("_b").alias("_cb"), "_carry",
    )
    ev = ev.join(carry, (F.col("user_sk") == F.col("_cu")) & (F.col("_b") == F.col("_cb")), "left")
    ev = ev.withColumn("_session", F.coalesce("_local_start", "_carry"))
    out = ev.groupBy("user_sk", "_session").agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count(F.lit(1)).alias("events"),
    )
    return out.select("user_sk", "session_start", "session_end", "events")


def sessionize_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sessions separated by more than 30 minutes without events."""
    return sessions(Tables(spark, tables_dir).wh_events)


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each first-week cohort active in each later week (weeks start on Monday)."""
    facts = Tables(spark, tables_dir).wh_events.where(
        F.col("user_sk").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    # Reduce to one row per user and active week first: a heavy user becomes a few rows.
    day = F.to_date("event_timestamp")
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    active = facts.select("user_sk", monday.alias("week")).distinct()
    cohort = active.groupBy("user_sk").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohort, "user_sk")
    counts = joined.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


# -- reference SQL (DuckDB, over the same tables registered as views) ----------------------

BANNER_UNIT_DAY_TOTALS_SQL = f"""
SELECT b.banner_name, b.banner_size, f.unit_name, c.day_name,
       count(*) AS events, sum(f.unit_value) AS total_unit_value
FROM wh_events f
LEFT JOIN {R.BANNERS} b ON f.banner_sk = b.banner_sk
LEFT JOIN {R.CALENDAR} c ON f.time_sk = c.time_sk
GROUP BY ALL
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT event_date, event_name, count(*) AS events, count(DISTINCT user_sk) AS users
FROM wh_events GROUP BY ALL
"""

DWELL_BY_CATEGORY_SQL = f"""
SELECT c.category_l1, c.category_l2, count(*) AS events,
       sum(f.unit_value) AS total_seconds, avg(f.unit_value) AS avg_seconds
FROM wh_events f LEFT JOIN {R.CONTENTS} c ON f.content_sk = c.content_sk
WHERE f.unit_name = 'seconds'
GROUP BY ALL
"""

GEO_ENGAGEMENT_SQL = f"""
SELECT l.country, l.city, count(*) AS events, count(DISTINCT f.user_sk) AS users,
       count(*) FILTER (WHERE f.event_name = 'click') AS clicks
FROM wh_events f LEFT JOIN {R.LOCATIONS} l ON f.location_sk = l.location_sk
GROUP BY ALL
"""

BANNER_SIZE_PERFORMANCE_SQL = f"""
SELECT banner_size, impressions, clicks,
       CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr
FROM (
  SELECT b.banner_size,
         count(*) FILTER (WHERE f.event_name = 'impression') AS impressions,
         count(*) FILTER (WHERE f.event_name = 'click') AS clicks
  FROM wh_events f LEFT JOIN {R.BANNERS} b ON f.banner_sk = b.banner_sk
  GROUP BY ALL
)
"""

USER_DAILY_ACTIVITY_SQL = """
SELECT user_sk, event_date, count(*) AS events,
       coalesce(sum(unit_value) FILTER (WHERE unit_name = 'seconds'), 0.0) AS dwell_seconds
FROM wh_events WHERE user_sk IS NOT NULL GROUP BY ALL
"""

WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT c.is_weekend, f.unit_name, count(*) AS events, sum(f.unit_value) AS total_unit_value
FROM wh_events f LEFT JOIN {R.CALENDAR} c ON f.time_sk = c.time_sk
GROUP BY ALL
"""

TOP_BANNERS_PER_DAY_SQL = """
WITH d AS (
  SELECT event_date, banner_sk, count(*) AS events FROM wh_events
  WHERE banner_sk IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
)
SELECT event_date, CAST(rnk AS INTEGER) AS rank, banner_sk, events FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY events DESC, banner_sk ASC) AS rnk FROM d
) WHERE rnk <= 3
"""

TOP_CONTENT_PER_CATEGORY_SQL = f"""
WITH d AS (
  SELECT c.category_l1, c.url, count(*) AS events
  FROM wh_events f LEFT JOIN {R.CONTENTS} c ON f.content_sk = c.content_sk
  WHERE f.content_sk IS NOT NULL GROUP BY ALL
)
SELECT category_l1, CAST(rnk AS INTEGER) AS rank, url, events FROM (
  SELECT *, row_number() OVER (PARTITION BY category_l1 ORDER BY events DESC, url ASC NULLS LAST) AS rnk FROM d
) WHERE rnk <= 5
"""

SENTIMENT_ENGAGEMENT_SQL = f"""
SELECT CASE WHEN c.sentiment IS NULL THEN 'unknown' WHEN c.sentiment < -0.2 THEN 'negative'
            WHEN c.sentiment > 0.2 THEN 'positive' ELSE 'neutral' END AS band,
       count(*) AS events,
       count(*) FILTER (WHERE f.event_name = 'click') AS clicks,
       avg(f.unit_value) FILTER (WHERE f.unit_name = 'seconds') AS avg_dwell
FROM wh_events f LEFT JOIN {R.CONTENTS} c ON f.content_sk = c.content_sk
GROUP BY ALL
"""

ELEMENT_CLICK_COUNTS_SQL = """
SELECT banner_sk, element_id, count(*) AS clicks FROM wh_events WHERE event_name = 'click' GROUP BY ALL
"""

SCROLL_DEPTH_BY_CONTENT_SQL = """
SELECT content_sk, count(*) AS events, max(unit_value) AS max_pixels, avg(unit_value) AS avg_pixels
FROM wh_events
WHERE unit_name = 'pixels' AND unit_value IS NOT NULL AND content_sk IS NOT NULL
GROUP BY ALL
"""

HOURLY_EVENT_VOLUME_SQL = """
SELECT dayname(CAST(event_timestamp AS DATE)) AS day_name, CAST(hour(event_timestamp) AS INTEGER) AS hour,
       count(*) AS events
FROM wh_events WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

ENTITY_MENTIONS_SQL = f"""
WITH f AS (
  SELECT f.content_sk,
         list_distinct(list_filter(list_transform(string_split(c.entities, ','), lambda p: {R.strip('p')}),
                                   lambda p: p <> '')) AS ents
  FROM wh_events f LEFT JOIN {R.CONTENTS} c ON f.content_sk = c.content_sk
)
SELECT entity, count(*) AS events, count(DISTINCT content_sk) AS pages
FROM (SELECT content_sk, unnest(ents) AS entity FROM f)
GROUP BY entity
"""

MONTHLY_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(c.month) = 0 THEN 'month' WHEN grouping(c.quarter) = 0 THEN 'quarter'
            WHEN grouping(c.year) = 0 THEN 'year' ELSE 'all' END AS level,
       c.year, c.quarter, c.month, count(*) AS events, sum(f.unit_value) AS total_unit_value
FROM wh_events f JOIN {R.CALENDAR} c ON f.time_sk = c.time_sk
GROUP BY ROLLUP (c.year, c.quarter, c.month)
"""

USER_FIRST_SEEN_SQL = """
SELECT user_sk, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen, count(*) AS events
FROM wh_events WHERE user_sk IS NOT NULL GROUP BY user_sk HAVING min(event_timestamp) IS NOT NULL
"""

WEEKLY_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_sk, CAST(date_trunc('week', CAST(event_timestamp AS DATE)) AS DATE) AS week
  FROM wh_events WHERE user_sk IS NOT NULL AND event_timestamp IS NOT NULL
),
c AS (SELECT user_sk, min(week) AS cohort_week FROM a GROUP BY user_sk),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, a.week) // 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS active_users
FROM a JOIN c USING (user_sk) JOIN s USING (cohort_week)
GROUP BY ALL
"""

SESSIONIZE_USER_EVENTS_SQL = """
WITH e AS (
  SELECT user_sk, event_timestamp AS t FROM wh_events WHERE user_sk IS NOT NULL AND event_timestamp IS NOT NULL
),
g AS (
  SELECT user_sk, t,
         CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
  FROM e WINDOW w AS (PARTITION BY user_sk ORDER BY t)
),
s AS (SELECT user_sk, t, sum(st) OVER (PARTITION BY user_sk ORDER BY t, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_sk, min(t) AS session_start, max(t) AS session_end, count(*) AS events FROM s GROUP BY user_sk, sid
"""
