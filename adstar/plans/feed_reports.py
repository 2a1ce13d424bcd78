"""Reports over the raw feed and the API call log: health, dirt, replays and skew.

They answer what a loader operator asks before and after a load: which calls
failed, how dirty each fetch is, which rows cannot become facts, which ids came
back changed, how late events arrive, and which keys are heavy enough to skew
the lookups.  All are aggregations with map-side partial combining; none
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.functions import (
    micros_between,
    CALENDAR_END, CALENDAR_START, calendar_attributes, date_key, parse_event_timestamp, parse_long,
    timestamp_malformed,
)
from adstar.operators.cleaning import clean_events
from adstar.operators.facts import calendar_days, chosen_events, exclude_loaded, lookup_dimension_keys
from adstar.operators.selection import least_row
from adstar.plans import duckdb_rules as R
from adstar.schemas import STAGING_COLUMNS
from adstar.session import materialize, scratch_dir
from adstar.sources.loaded_ids import stored_among
from adstar.sources.payloads import explode_payloads, quarantined_payloads
from adstar.sources.tables import Tables

_MICROS_PER_HOUR = 3_600_000_000


def distinct_calls(fetch_log: DataFrame) -> DataFrame:
    """One line per fetch id; a line logged twice is an identical copy."""
    others = [c for c in fetch_log.columns if c != "fetch_id"]
    return least_row(fetch_log, ["fetch_id"], others, others)


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each API call as failed, empty or loaded, with the rows it returned."""
    t = Tables(spark, tables_dir)
    calls = distinct_calls(t.fetch_log)
    rows = t.banner_feed.groupBy(F.col("fetch_id").alias("_f")).agg(F.count(F.lit(1)).alias("rows"))
    joined = calls.join(rows, F.col("fetch_id") == F.col("_f"), "left").fillna(0, subset=["rows"])
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull() | (status != 200), F.lit("failed"))
        .when(F.col("rows") == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    return joined.select("fetch_id", outcome.alias("outcome"), "rows")


def fetch_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, failures, timeouts and mean call time per day of the API call log."""
    calls = distinct_calls(Tables(spark, tables_dir).fetch_log)
    status = F.col("http_status")
    return calls.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(status.isNotNull() & (status != 200)).alias("failed"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.avg(micros_between("started_at", "finished_at") / 1_000_000).alias("avg_seconds"),
    )


def _outages(calls: DataFrame) -> DataFrame:
    """Runs of failed calls, with the start times of the successful calls around them.

    Each failed call looks for the successful ones next to it within its day, then in the days around.
    So windows hold the calls of one day, or one row per day.
    """
    mark = F.struct("started_at", "fetch_id")
    worked = F.coalesce(F.col("http_status") == 200, F.lit(False))
    marked = calls.select(F.to_date("started_at").alias("day"), mark.alias("call"), F.when(worked, mark).alias("good"))
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    in_day, over_days = Window.partitionBy("day").orderBy("call"), Window.orderBy("_day")
    near = marked.withColumns({"before": F.max("good").over(in_day.rowsBetween(first, -1)), "after": F.min("good").over(in_day.rowsBetween(1, last))})
    days = marked.groupBy(F.col("day").alias("_day")).agg(F.min("good").alias("low"), F.max("good").alias("high"))
    days = days.select("_day", F.max("high").over(over_days.rowsBetween(first, -1)).alias("earlier"), F.min("low").over(over_days.rowsBetween(1, last)).alias("later"))
    failed = near.where("good is null").join(days, F.col("day").eqNullSafe(F.col("_day")))
    runs = failed.groupBy(F.coalesce("before", "earlier").alias("b"), F.coalesce("after", "later").alias("a")).agg(F.min("call").alias("c"), F.count("*").alias("failed_calls"))
    return runs.select(F.col("c.fetch_id").alias("first_fetch"), "failed_calls", F.col("b.started_at").alias("outage_start"), F.col("a.started_at").alias("outage_end"))


def api_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of failed API calls, and how many events issued meanwhile still arrived.

    Events meet outages by day.  Only the first and the last outage can be open-ended; those two are
    compared with all events.
    """
    t = Tables(spark, tables_dir)
    outages = materialize(_outages(distinct_calls(t.fetch_log)), "outages")
    events = t.banner_feed.select(parse_long("id").alias("id"), parse_event_timestamp("issue_date").alias("at")).where("id is not null and at is not null")
    inside = F.coalesce(F.col("at") >= F.col("outage_start"), F.lit(True)) & F.coalesce(F.col("at") < F.col("outage_end"), F.lit(True))
    open_ended = F.col("outage_start").isNull() | F.col("outage_end").isNull()
    by_day = outages.where(~open_ended).withColumn("day", F.explode(F.sequence(F.to_date("outage_start"), F.to_date("outage_end"))))
    met = events.join(by_day, (F.to_date("at") == F.col("day")) & inside).select("first_fetch", "id")
    met = met.union(events.join(F.broadcast(outages.where(open_ended)), inside).select("first_fetch", "id"))
    arrived = met.distinct().groupBy("first_fetch").agg(F.count("*").alias("arrived_events"))
    return outages.join(arrived, "first_fetch", "left").fillna(0, subset=["arrived_events"])


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch, counts of null and junk ids, repeats, bad timestamps, off-calendar days, null keys."""
    t = Tables(spark, tables_dir)
    feed = t.banner_feed.select(
        "fetch_id", "id", "issue_date", "unity_user_id", "ip", "url", "banner_id",
        parse_long("id").alias("_pid"),
        parse_event_timestamp("issue_date").alias("_ts"),
    )
    feed = feed.withColumn("_day_sk", date_key(F.to_date("_ts")))
    feed = feed.join(calendar_days(t.wh_calendar), F.col("_day_sk") == F.col("_cal_sk"), "left")
    per_fetch = feed.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("id").isNotNull() & F.col("_pid").isNull()).alias("junk_ids"),
        (F.count("_pid") - F.count_distinct("_pid")).alias("repeated"),
        F.count_if(F.col("issue_date").isNotNull() & F.col("_ts").isNull()).alias("malformed_ts"),
        F.count_if(F.col("issue_date").isNull()).alias("null_ts"),
        F.count_if(F.col("_ts").isNotNull() & F.col("_cal_sk").isNull()).alias("off_calendar"),
        F.count_if(F.col("unity_user_id").isNull()).alias("null_users"),
        F.count_if(F.col("ip").isNull()).alias("null_ips"),
        F.count_if(F.col("url").isNull()).alias("null_urls"),
        F.count_if(F.col("banner_id").isNull()).alias("null_banners"),
    )
    return per_fetch


def bad_events(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot become facts, with the reason: a bad id, else a malformed timestamp."""
    reason = (
        F.when(parse_long("id").isNull(), F.lit("bad_id"))
        .when(timestamp_malformed("issue_date"), F.lit("bad_timestamp"))
    )
    rows = feed.select("fetch_id", "id", "issue_date", reason.alias("reason"))
    return rows.where(F.col("reason").isNotNull())


def quarantine_bad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the feed rows that cannot become facts in their own table; the rows set aside."""
    path = scratch_dir(spark, "quarantine_bad_events")
    bad_events(Tables(spark, tables_dir).banner_feed).write.mode("append").parquet(path)
    return spark.read.schema("fetch_id bigint, id string, issue_date string, reason string").parquet(path)


def conflicting_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that arrived more than once with different cleaned content."""
    staged = clean_events(Tables(spark, tables_dir).banner_feed, keep=("fetch_id",)).where(F.col("id").isNotNull())
    versions = staged.groupBy(*STAGING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("fetch_id").alias("first"), F.max("fetch_id").alias("last"),
    )
    per_id = versions.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first_fetch"),
        F.max("last").alias("last_fetch"),
    )
    return per_id.where(F.col("versions") >= 2)


def replay_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch, its distinct ids, those seen in an earlier fetch or in the fact history, and fresh ones."""
    t = Tables(spark, tables_dir)
    pairs = t.banner_feed.select("fetch_id", parse_long("id").alias("id"))
    pairs = pairs.where(F.col("id").isNotNull()).distinct()
    first = pairs.groupBy(F.col("id").alias("_fid")).agg(F.min("fetch_id").alias("_first"))
    history = t.wh_events.select(F.col("event_id").alias("_hid")).distinct().withColumn("_in_history", F.lit(True))
    flagged = pairs.join(first, F.col("id") == F.col("_fid")).join(history, F.col("id") == F.col("_hid"), "left")
    seen = F.col("_first") < F.col("fetch_id")
    hist = F.col("_in_history").isNotNull()
    return flagged.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(seen).alias("seen_before"),
        F.count_if(hist).alias("in_history"),
        F.count_if(~seen & ~hist).alias("fresh"),
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch, timed events, those fetched more than a day after they happened, and the largest lag."""
    feed = Tables(spark, tables_dir).banner_feed
    feed = feed.select("fetch_id", "fetched_at", parse_event_timestamp("issue_date").alias("_ts"))
    lag = micros_between("_ts", "fetched_at")
    return feed.groupBy("fetch_id").agg(
        F.count("_ts").alias("timed"),
        F.count_if(lag > 24 * _MICROS_PER_HOUR).alias("late"),
        (F.max(lag) / _MICROS_PER_HOUR).cast("double").alias("max_lag_hours"),
    )


def exclude_loaded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed ids not yet in the fact history, with how many copies and fetches brought each."""
    t = Tables(spark, tables_dir)
    ids = t.banner_feed.select("fetch_id", parse_long("id").alias("event_id"))
    ids = ids.where(F.col("event_id").isNotNull())
    per_id = ids.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("fetch_id").alias("fetches"))
    return exclude_loaded(per_id, stored_among(t.wh_events, ids.select("event_id")), "event_id")


def date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day keys of the event dates in the feed, whether the calendar holds them, and feed rows per day."""
    t = Tables(spark, tables_dir)
    days = t.banner_feed.select(F.to_date(parse_event_timestamp("issue_date")).alias("date")).where(F.col("date").isNotNull())
    per_day = days.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).withColumn("time_sk", date_key("date"))
    joined = per_day.join(calendar_days(t.wh_calendar), F.col("time_sk") == F.col("_cal_sk"), "left")
    return joined.select("date", "time_sk", F.col("_cal_sk").isNotNull().alias("in_calendar"), "rows")


def calendar_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows for every day from the earliest to the latest well-formed event date of the feed."""
    feed = Tables(spark, tables_dir).banner_feed
    days = feed.select(F.to_date(parse_event_timestamp("issue_date")).alias("d"))
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    # One row per day of the span: bounded by the span in days, not by the number of events.
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return spine.select(*calendar_attributes(F.col("date")))


def dimension_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (ip, country, city) sets of the cleaned feed, with how many sets each ip has."""
    staged = clean_events(Tables(spark, tables_dir).banner_feed).where(F.col("ip").isNotNull())
    combos = staged.groupBy("ip", "country", "city").agg(F.count(F.lit(1)).alias("rows"))
    variants = combos.groupBy(F.col("ip").alias("_ip")).agg(F.count(F.lit(1)).alias("variants"))
    return combos.join(variants, F.col("ip") == F.col("_ip")).drop("_ip")


def location_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored IPs for which the feed reports a country and city pair other than any stored one."""
    t = Tables(spark, tables_dir)
    staged = clean_events(t.banner_feed).where(F.col("ip").isNotNull())
    pairs = staged.groupBy("ip", "country", "city").agg(F.count(F.lit(1)).alias("rows"))
    stored = t.wh_locations.select(
        F.col("ip_address").alias("_ip"), F.col("country").alias("_country"), F.col("city").alias("_city"),
    ).distinct()
    known = stored.select(F.col("_ip").alias("_kip")).distinct()
    same = (
        (F.col("ip") == F.col("_ip"))
        & F.col("country").eqNullSafe(F.col("_country"))
        & F.col("city").eqNullSafe(F.col("_city"))
    )
    drifting = pairs.join(known, F.col("ip") == F.col("_kip"), "left_semi").join(stored, same, "left_anti")
    return drifting.groupBy(F.col("ip").alias("ip_address")).agg(
        F.sum("rows").cast("bigint").alias("drift_rows"), F.count(F.lit(1)).alias("variants"),
    )


def top_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five heaviest user ids, IPs and URLs of the feed, with their share of all rows."""
    feed = Tables(spark, tables_dir).banner_feed
    kinds = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("unity_user_id").alias("natural_key")),
        F.struct(F.lit("ip").alias("kind"), F.col("ip").alias("natural_key")),
        F.struct(F.lit("url").alias("kind"), F.col("url").alias("natural_key")),
    )
    # Null values are counted too, so the counts of one kind add up to every feed row.
    counts = feed.select(F.inline(kinds)).groupBy("kind", "natural_key").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy(F.col("kind").alias("_kind")).agg(F.sum("rows").alias("_total"))
    w = Window.partitionBy("kind").orderBy(F.col("rows").desc(), F.col("natural_key").asc())
    named = counts.where(F.col("natural_key").isNotNull())
    top = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
    # One row per kind: a bounded broadcast.
    top = top.join(F.broadcast(totals), F.col("kind") == F.col("_kind"))
    return top.select("kind", "rank", "natural_key", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def feed_banner_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and unit value per banner, unit and day name, from the raw feed alone."""
    staged = clean_events(Tables(spark, tables_dir).banner_feed)
    chosen = chosen_events(staged)
    day = F.to_date(parse_event_timestamp("issue_date"))
    in_range = (day >= F.lit(CALENDAR_START)) & (day <= F.lit(CALENDAR_END))
    rows = chosen.select(
        "banner_name", "banner_size", "unit_name", "unit_value",
        F.when(in_range, F.date_format(day, "EEEE")).alias("day_name"),
    )
    return rows.groupBy("banner_name", "banner_size", "unit_name", "day_name").agg(
        F.count(F.lit(1)).alias("events"), F.sum("unit_value").alias("total_unit_value"),
    )


def feed_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned feed row with the stored dimension keys it resolves to (null on a miss)."""
    t = Tables(spark, tables_dir)
    staged = clean_events(t.banner_feed, keep=("fetch_id",))
    return lookup_dimension_keys(
        staged, t.wh_users, t.wh_locations, t.wh_content, t.wh_banners, t.wh_calendar, keep=("fetch_id",),
    )


def payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event objects of every landed file that is a JSON array of objects; others are quarantined.

    The quarantine list (file name and reason) is written to its own table.
    """
    files = Tables(spark, tables_dir).landing_files
    quarantined_payloads(files).write.mode("append").parquet(scratch_dir(spark, "payload_quarantine"))
    return explode_payloads(files)


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files the loader rejects, with the reason: empty, not a JSON array, or not all objects."""
    return quarantined_payloads(Tables(spark, tables_dir).landing_files)


# -- reference SQL (DuckDB, over the same tables registered as views) ----------------------

_TS = R.parse_ts("issue_date")
_PID = R.parse_long("id")

FETCH_OUTCOMES_SQL = """
WITH calls AS (SELECT DISTINCT fetch_id, http_status FROM fetch_log),
     r AS (SELECT fetch_id, count(*) AS n FROM banner_feed GROUP BY fetch_id)
SELECT c.fetch_id,
       CASE WHEN c.http_status IS NULL OR c.http_status <> 200 THEN 'failed'
            WHEN coalesce(r.n, 0) = 0 THEN 'empty' ELSE 'loaded' END AS outcome,
       coalesce(r.n, 0) AS rows
FROM calls c LEFT JOIN r USING (fetch_id)
"""

FETCH_HEALTH_DAILY_SQL = """
WITH calls AS (SELECT DISTINCT * FROM fetch_log)
SELECT CAST(started_at AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS failed,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS avg_seconds
FROM calls GROUP BY ALL
"""

API_OUTAGES_SQL = f"""
WITH calls AS (
  SELECT fetch_id, started_at, coalesce(http_status = 200, false) AS worked,
         count(*) FILTER (WHERE http_status = 200) OVER (ORDER BY started_at, fetch_id) AS run
  FROM (SELECT DISTINCT fetch_id, started_at, http_status FROM fetch_log)
),
outages AS (
  SELECT run, arg_min(fetch_id, (started_at, fetch_id)) AS first_fetch, count(*) AS failed_calls
  FROM calls WHERE NOT worked GROUP BY run
),
bounded AS (
  SELECT first_fetch, failed_calls, b.started_at AS outage_start, a.started_at AS outage_end
  FROM outages o LEFT JOIN calls b ON b.worked AND b.run = o.run LEFT JOIN calls a ON a.worked AND a.run = o.run + 1
),
events AS (SELECT {_PID} AS pid, {_TS} AS ts FROM banner_feed)
SELECT first_fetch, failed_calls, outage_start, outage_end, count(DISTINCT pid) AS arrived_events
FROM bounded LEFT JOIN events
  ON ts IS NOT NULL AND (outage_start IS NULL OR ts >= outage_start) AND (outage_end IS NULL OR ts < outage_end)
GROUP BY ALL
"""

FEED_QUALITY_REPORT_SQL = f"""
WITH f AS (
  SELECT fetch_id, id, issue_date, unity_user_id, ip, url, banner_id, {_PID} AS pid, {_TS} AS ts
  FROM banner_feed
)
SELECT fetch_id, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND pid IS NULL) AS junk_ids,
       count(pid) - count(DISTINCT pid) AS repeated,
       count(*) FILTER (WHERE issue_date IS NOT NULL AND ts IS NULL) AS malformed_ts,
       count(*) FILTER (WHERE issue_date IS NULL) AS null_ts,
       count(*) FILTER (WHERE ts IS NOT NULL AND {R.date_key('CAST(ts AS DATE)')} NOT IN
                        (SELECT time_sk FROM wh_calendar)) AS off_calendar,
       count(*) FILTER (WHERE unity_user_id IS NULL) AS null_users,
       count(*) FILTER (WHERE ip IS NULL) AS null_ips,
       count(*) FILTER (WHERE url IS NULL) AS null_urls,
       count(*) FILTER (WHERE banner_id IS NULL) AS null_banners
FROM f GROUP BY fetch_id
"""

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT fetch_id, id, issue_date, reason FROM (
  SELECT fetch_id, id, issue_date,
         CASE WHEN ({_PID}) IS NULL THEN 'bad_id' WHEN {R.malformed('issue_date')} THEN 'bad_timestamp' END AS reason
  FROM banner_feed
) WHERE reason IS NOT NULL
"""

CONFLICTING_EVENT_IDS_SQL = f"""
WITH s AS ({R.CLEAN_FEED}),
v AS (
  SELECT {", ".join(STAGING_COLUMNS)}, count(*) AS copies, min(fetch_id) AS f, max(fetch_id) AS l
  FROM s WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, CAST(sum(copies) AS BIGINT) AS copies, count(*) AS versions, min(f) AS first_fetch, max(l) AS last_fetch
FROM v GROUP BY id HAVING count(*) >= 2
"""

REPLAY_OVERLAP_SQL = f"""
WITH p AS (SELECT DISTINCT fetch_id, {_PID} AS id FROM banner_feed),
q AS (SELECT * FROM p WHERE id IS NOT NULL),
first AS (SELECT id, min(fetch_id) AS f FROM q GROUP BY id),
h AS (SELECT DISTINCT event_id FROM wh_events)
SELECT q.fetch_id, count(*) AS ids,
       count(*) FILTER (WHERE first.f < q.fetch_id) AS seen_before,
       count(*) FILTER (WHERE h.event_id IS NOT NULL) AS in_history,
       count(*) FILTER (WHERE first.f >= q.fetch_id AND h.event_id IS NULL) AS fresh
FROM q JOIN first USING (id) LEFT JOIN h ON q.id = h.event_id
GROUP BY q.fetch_id
"""

LATE_ARRIVALS_SQL = f"""
WITH f AS (SELECT fetch_id, fetched_at, {_TS} AS ts FROM banner_feed)
SELECT fetch_id, count(ts) AS timed,
       count(*) FILTER (WHERE epoch_us(fetched_at) - epoch_us(ts) > 24 * 3600000000) AS late,
       max(epoch_us(fetched_at) - epoch_us(ts)) / 3600000000.0 AS max_lag_hours
FROM f GROUP BY fetch_id
"""

EXCLUDE_LOADED_EVENTS_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT fetch_id) AS fetches
FROM (SELECT {_PID} AS event_id, fetch_id FROM banner_feed)
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM wh_events WHERE event_id IS NOT NULL)
GROUP BY event_id
"""

DATE_KEYS_SQL = f"""
SELECT date, {R.date_key('date')} AS time_sk,
       {R.date_key('date')} IN (SELECT time_sk FROM wh_calendar) AS in_calendar, count(*) AS rows
FROM (SELECT CAST({_TS} AS DATE) AS date FROM banner_feed) WHERE date IS NOT NULL GROUP BY date
"""

CALENDAR_SPINE_SQL = f"""
WITH b AS (SELECT min(CAST({_TS} AS DATE)) AS lo, max(CAST({_TS} AS DATE)) AS hi FROM banner_feed),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE lo IS NOT NULL)
SELECT {R.calendar_columns('d')} FROM d
"""

DIMENSION_CANDIDATES_SQL = f"""
WITH s AS ({R.CLEAN_FEED}),
c AS (SELECT ip, country, city, count(*) AS rows FROM s WHERE ip IS NOT NULL GROUP BY ALL)
SELECT ip, country, city, rows, count(*) OVER (PARTITION BY ip) AS variants FROM c
"""

LOCATION_DRIFT_SQL = f"""
WITH s AS ({R.CLEAN_FEED}),
p AS (SELECT ip, country, city, count(*) AS rows FROM s WHERE ip IS NOT NULL GROUP BY ALL),
d AS (
  SELECT * FROM p WHERE ip IN (SELECT ip_address FROM wh_locations)
  AND NOT EXISTS (SELECT 1 FROM wh_locations w WHERE w.ip_address = p.ip
                  AND w.country IS NOT DISTINCT FROM p.country AND w.city IS NOT DISTINCT FROM p.city)
)
SELECT ip AS ip_address, CAST(sum(rows) AS BIGINT) AS drift_rows, count(*) AS variants FROM d GROUP BY ip
"""

TOP_FEED_KEYS_SQL = """
WITH k AS (
  SELECT 'user' AS kind, unity_user_id AS natural_key FROM banner_feed WHERE unity_user_id IS NOT NULL
  UNION ALL SELECT 'ip', ip FROM banner_feed WHERE ip IS NOT NULL
  UNION ALL SELECT 'url', url FROM banner_feed WHERE url IS NOT NULL
),
c AS (SELECT kind, natural_key, count(*) AS rows FROM k GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY rows DESC, natural_key ASC) AS rnk FROM c)
SELECT kind, CAST(rnk AS INTEGER) AS rank, natural_key, rows,
       rows / (SELECT count(*) FROM banner_feed) AS share
FROM r WHERE rnk <= 5
"""

FEED_BANNER_DAY_TOTALS_SQL = f"""
WITH s AS ({R.CLEAN_FEED}),
c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {R.FACT_ORDER}) AS rn
                 FROM s WHERE id IS NOT NULL) WHERE rn = 1
),
d AS (SELECT *, CAST({_TS} AS DATE) AS day FROM c)
SELECT banner_name, banner_size, unit_name,
       CASE WHEN day BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN dayname(day) END AS day_name,
       count(*) AS events, sum(unit_value) AS total_unit_value
FROM d GROUP BY ALL
"""

LOOKUP_DIMENSION_KEYS_SQL = f"""
WITH s AS ({R.CLEAN_FEED}),
u AS (SELECT user_id, min(user_sk) AS user_sk FROM wh_users GROUP BY user_id),
l AS (SELECT ip_address, min(location_sk) AS location_sk FROM wh_locations GROUP BY ip_address),
c AS (SELECT url, min(content_sk) AS content_sk FROM wh_content GROUP BY url),
b AS (SELECT banner_name, coalesce(banner_size, '') AS size, min(banner_sk) AS banner_sk FROM wh_banners GROUP BY ALL),
t AS (SELECT DISTINCT time_sk FROM wh_calendar)
SELECT s.fetch_id, s.id, u.user_sk, l.location_sk, c.content_sk, b.banner_sk, t.time_sk
FROM s
LEFT JOIN u ON s.unity_user_id = u.user_id
LEFT JOIN l ON s.ip = l.ip_address
LEFT JOIN c ON s.url = c.url
LEFT JOIN b ON s.banner_name = b.banner_name AND coalesce(s.banner_size, '') = b.size
LEFT JOIN t ON t.time_sk = {R.date_key(f"CAST({_TS} AS DATE)")}
"""
