"""Load jobs over a folder of tables: the feed loaded on top of the warehouse.

Jobs that write work in a fresh folder under the session's checkpoint folder.
They read the exported warehouse snapshot in place, write only new rows, and
return what they read back.  Jobs named ``load_*`` with no write are the plans
of one load of the whole feed as a single batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions import CALENDAR_END, CALENDAR_START, parse_event_timestamp, parse_long
from adstar.operators.cleaning import clean_events
from adstar.operators.corrections import load_corrections
from adstar.operators.dimensions import BANNER, CONTENT, LOCATION, USER, new_members
from adstar.operators.facts import exclude_loaded, fact_output, malformed_new_facts, new_facts
from adstar.operators.ingest import load_arrivals
from adstar.operators.loading import latest_batch, plan_load, write_load
from adstar.operators.pipeline import METRIC_COLUMNS, batch_metrics, fill_calendar, load_fetches
from adstar.operators.selection import least_row
from adstar.operators.summary import append_and_summarize, create_summary
from adstar.plans import duckdb_rules as R
from adstar.schemas import FACT_COLUMNS, STAGING_COLUMNS
from adstar.session import scratch_dir
from adstar.sources.loaded_ids import stored_among
from adstar.sources.tables import Tables
from adstar.sources.warehouse import Warehouse


def _whole_feed(t: Tables) -> DataFrame:
    return clean_events(t.banner_feed)


def _stored(t: Tables) -> DataFrame:
    """The ids of the feed whose events are stored already."""
    return stored_among(t.wh_events, t.banner_feed.select(parse_long("id")))


def extended_warehouse(spark: SparkSession, tables_dir: str, job: str) -> Warehouse:
    """A warehouse that reads the exported snapshot in place and keeps new rows in a fresh folder."""
    return Warehouse(spark, scratch_dir(spark, job), Tables(spark, tables_dir).snapshot()).create()


# -- plans of one load of the whole feed ------------------------------------------------

def load_dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users the whole feed would add to the stored user dimension."""
    t = Tables(spark, tables_dir)
    return new_members(_whole_feed(t), t.wh_users, USER)


def load_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations the whole feed would add: one per new IP, attributes of its first row."""
    t = Tables(spark, tables_dir)
    return new_members(_whole_feed(t), t.wh_locations, LOCATION)


def load_dim_banner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banner name and size pairs the whole feed would add, sizes matched with null as ''."""
    t = Tables(spark, tables_dir)
    return new_members(_whole_feed(t), t.wh_banners, BANNER)


def load_dim_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages the whole feed would add: one per new URL, attributes of its first row."""
    t = Tables(spark, tables_dir)
    return new_members(_whole_feed(t), t.wh_content, CONTENT)


def load_fact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts the whole feed would add: unseen ids, one row per id, with computed keys."""
    t = Tables(spark, tables_dir)
    return fact_output(new_facts(_whole_feed(t), _stored(t), t.wh_calendar))


def strict_timestamp_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New facts whose timestamp text is malformed: the rows that make a strict load fail."""
    t = Tables(spark, tables_dir)
    return malformed_new_facts(_whole_feed(t), _stored(t))


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per API call: rows fetched and staged, and rows each target gains, in a fetch-by-fetch load.

    Computed without writing; the numbers are those a load of the fetches in
    ascending order records.
    """
    t = Tables(spark, tables_dir)
    staged, stored = clean_events(t.banner_feed, keep=("fetch_id",)), t.snapshot()
    # Which fetch brings a key doesn't depend on its attributes, so they are left out.
    gained = {
        spec.table: new_members(staged, stored[spec.table], replace(spec, attributes={}, prefer=()), ["fetch_id"])
        for spec in (USER, LOCATION, BANNER, CONTENT)
    }
    first = staged.where("id is not null").groupBy("id").agg(F.min("fetch_id").alias("_batch"))
    gained["fact_events"] = exclude_loaded(first, _stored(t))
    per_batch = {target: frame.groupBy("_batch").agg(F.count(F.lit(1)).alias("rows")) for target, frame in gained.items()}
    fetched = t.banner_feed.groupBy(F.col("fetch_id").alias("_f")).agg(F.count(F.lit(1)).alias("fetched"))
    calls = t.fetch_log.select("fetch_id").distinct()
    calls = calls.join(fetched, F.col("fetch_id") == F.col("_f"), "left").drop("_f").fillna(0, subset=["fetched"])
    out = batch_metrics(per_batch, "fetch_id", calls.withColumn("staged", F.col("fetched")))
    return out.select("fetch_id", "fetched", "staged", *METRIC_COLUMNS.values())


def touched_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch of a fetch-by-fetch load, the day partitions that receive new facts, and how many."""
    t = Tables(spark, tables_dir)
    staged = clean_events(t.banner_feed, keep=("fetch_id",))
    # The copy of an event that is kept is the first by fetch, then by the text of its date.
    order = ["fetch_id", "issue_date"]
    first = exclude_loaded(least_row(staged.where("id is not null"), ["id"], order, order), _stored(t))
    day = F.to_date(parse_event_timestamp("issue_date"))
    return first.groupBy("fetch_id", day.alias("event_date")).agg(F.count(F.lit(1)).alias("new_facts"))


# -- jobs that write ---------------------------------------------------------------------

def full_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all API calls and landed files into the warehouse in order of arrival; one row per call and file."""
    t = Tables(spark, tables_dir)
    return load_arrivals(extended_warehouse(spark, tables_dir, "full_ingest"), t.fetch_log, t.banner_feed, t.landing_files)


def staging_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after every non-empty fetch replaced it in turn: the last fetch's rows."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, scratch_dir(spark, "staging_refresh")).create()
    staged = clean_events(t.banner_feed, keep=("fetch_id",))
    wh.overwrite_staging(latest_batch(staged, "fetch_id"))
    return wh.read("staging_raw_events").select(*STAGING_COLUMNS)


def star_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole cleaned feed as one staged batch into the warehouse; rows inserted per target."""
    t = Tables(spark, tables_dir)
    wh = extended_warehouse(spark, tables_dir, "star_transform")
    wh.overwrite_staging(_whole_feed(t))
    staged = wh.read("staging_raw_events")
    result = write_load(wh, plan_load(staged, wh.tables_for(staged)))
    rows = [(target, n) for target, n in result.inserted.items()]
    return spark.createDataFrame(rows, "target string, inserted bigint")


def feed_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every fetch of the feed in order into the warehouse; the facts inserted."""
    t = Tables(spark, tables_dir)
    wh = extended_warehouse(spark, tables_dir, "feed_batch_load")
    load_fetches(wh, t.banner_feed, calls=t.fetch_log)
    return wh.added("fact_events").select(*FACT_COLUMNS)


def warehouse_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse from the feed alone: empty tables, calendar first, then every fetch."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, scratch_dir(spark, "warehouse_rebuild")).create()
    fill_calendar(wh, CALENDAR_START, CALENDAR_END)
    load_fetches(wh, t.banner_feed)
    return wh.read("fact_events").select(*FACT_COLUMNS)


def fact_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest copy of every event of the feed in place of the stored fact; the facts written."""
    t = Tables(spark, tables_dir)
    stored = t.snapshot()
    # Facts are replaced, so the warehouse needs its own; dimensions only gain members and are read in place.
    wh = Warehouse(spark, scratch_dir(spark, "fact_corrections"), {k: v for k, v in stored.items() if k != "fact_events"}).create()
    wh.append_facts(stored["fact_events"])
    return load_corrections(wh, clean_events(t.banner_feed, keep=("fetch_id",)), [-F.col("fetch_id")])


def daily_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed's new facts and refresh the stored daily summary; the summary rows of the days they fall on."""
    wh = extended_warehouse(spark, tables_dir, "daily_summary_refresh")
    create_summary(wh)
    return append_and_summarize(wh, load_fact_events(spark, tables_dir))


def calendar_extend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the missing calendar days up to the end of the range; the days inserted."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, scratch_dir(spark, "calendar_extend")).create()
    wh.append("dim_time", t.wh_calendar)
    before = t.wh_calendar.select(F.col("time_sk").alias("_old"))
    fill_calendar(wh, CALENDAR_START, CALENDAR_END)
    return wh.read("dim_time").join(before, F.col("time_sk") == F.col("_old"), "left_anti")


# -- reference SQL (DuckDB, over the same tables registered as views) ----------------------

_CAL_KEYS = "(SELECT DISTINCT time_sk FROM wh_calendar)"


def _facts_sql(order: str, exclude_loaded: bool, time_sk: str, extra: str = "") -> str:
    where = "id IS NOT NULL" + (" AND id NOT IN (SELECT event_id FROM wh_events WHERE event_id IS NOT NULL)" if exclude_loaded else "")
    chosen = (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS _rn "
        f"FROM ({R.CLEAN_FEED}) WHERE {where}) WHERE _rn = 1)"
    )
    return R.fact_select(chosen, time_sk) + extra


_DAY = f"CAST({R.parse_ts('s.issue_date')} AS DATE)"
_IN_CALENDAR = f"(SELECT max(c.time_sk) FROM {_CAL_KEYS} c WHERE c.time_sk = {R.date_key(_DAY)})"
_IN_RANGE = f"CASE WHEN {_DAY} BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN {R.date_key(_DAY)} END"

LOAD_FACT_EVENTS_SQL = _facts_sql(R.FACT_ORDER, True, _IN_CALENDAR)
FEED_BATCH_LOAD_SQL = _facts_sql(f"fetch_id ASC, {R.FACT_ORDER}", True, _IN_CALENDAR)
WAREHOUSE_REBUILD_SQL = _facts_sql(f"fetch_id ASC, {R.FACT_ORDER}", False, _IN_RANGE)

STRICT_TIMESTAMP_CHECK_SQL = f"""
SELECT id AS event_id, issue_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {R.FACT_ORDER}) AS _rn FROM ({R.CLEAN_FEED})
  WHERE id IS NOT NULL AND id NOT IN (SELECT event_id FROM wh_events WHERE event_id IS NOT NULL)
) WHERE _rn = 1 AND {R.malformed('issue_date')}
"""

LOAD_DIM_USER_SQL = f"""
SELECT {R.sk('u')} AS user_sk, u AS user_id
FROM (SELECT DISTINCT unity_user_id AS u FROM banner_feed WHERE unity_user_id IS NOT NULL)
WHERE u NOT IN (SELECT user_id FROM wh_users WHERE user_id IS NOT NULL)
"""

LOAD_DIM_LOCATION_SQL = f"""
SELECT {R.sk('ip')} AS location_sk, ip AS ip_address, country, city FROM (
  SELECT ip, country, city,
         row_number() OVER (PARTITION BY ip ORDER BY id ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST) AS _rn
  FROM ({R.CLEAN_FEED}) WHERE ip IS NOT NULL
) WHERE _rn = 1 AND ip NOT IN (SELECT ip_address FROM wh_locations WHERE ip_address IS NOT NULL)
"""

LOAD_DIM_BANNER_SQL = f"""
SELECT {R.banner_sk('banner_name', 'banner_size')} AS banner_sk, banner_name, banner_size FROM (
  SELECT DISTINCT banner_name, banner_size FROM ({R.CLEAN_FEED}) WHERE banner_name IS NOT NULL
) p WHERE NOT EXISTS (
  SELECT 1 FROM wh_banners b WHERE b.banner_name = p.banner_name
  AND coalesce(b.banner_size, '') = coalesce(p.banner_size, '')
)
"""

_CONTENT_ORDER = "id ASC NULLS LAST, sentiment ASC NULLS LAST, entities ASC NULLS LAST, " \
    "category_l1 ASC NULLS LAST, category_l2 ASC NULLS LAST, category_l3 ASC NULLS LAST"

LOAD_DIM_CONTENT_SQL = f"""
SELECT {R.sk('url')} AS content_sk, url, sentiment, entities, category_l1, category_l2, category_l3 FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY {_CONTENT_ORDER}) AS _rn
  FROM ({R.CLEAN_FEED}) WHERE url IS NOT NULL
) WHERE _rn = 1 AND url NOT IN (SELECT url FROM wh_content WHERE url IS NOT NULL)
"""

STAR_TRANSFORM_SQL = f"""
SELECT 'dim_user' AS target, count(*) AS inserted FROM ({LOAD_DIM_USER_SQL})
UNION ALL SELECT 'dim_location', count(*) FROM ({LOAD_DIM_LOCATION_SQL})
UNION ALL SELECT 'dim_banner', count(*) FROM ({LOAD_DIM_BANNER_SQL})
UNION ALL SELECT 'dim_content', count(*) FROM ({LOAD_DIM_CONTENT_SQL})
UNION ALL SELECT 'fact_events', count(*) FROM ({LOAD_FACT_EVENTS_SQL})
"""

STAGING_REFRESH_SQL = f"""
SELECT {", ".join(STAGING_COLUMNS)} FROM ({R.CLEAN_FEED})
WHERE fetch_id = (SELECT max(fetch_id) FROM banner_feed)
"""

_FIRST_FETCH_FACTS = f"""
SELECT s.fetch_id, CAST({R.parse_ts('s.issue_date')} AS DATE) AS event_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_id ASC, {R.FACT_ORDER}) AS _rn FROM ({R.CLEAN_FEED})
  WHERE id IS NOT NULL AND id NOT IN (SELECT event_id FROM wh_events WHERE event_id IS NOT NULL)
) s WHERE _rn = 1
"""

TOUCHED_PARTITIONS_SQL = f"""
SELECT fetch_id, event_date, count(*) AS new_facts FROM ({_FIRST_FETCH_FACTS}) GROUP BY ALL
"""

LOAD_METRICS_SQL = f"""
WITH s AS ({R.CLEAN_FEED}),
users AS (
  SELECT f, count(*) AS n FROM (SELECT unity_user_id, min(fetch_id) AS f FROM s WHERE unity_user_id IS NOT NULL
    AND unity_user_id NOT IN (SELECT user_id FROM wh_users WHERE user_id IS NOT NULL) GROUP BY 1) GROUP BY f
),
locations AS (
  SELECT f, count(*) AS n FROM (SELECT ip, min(fetch_id) AS f FROM s WHERE ip IS NOT NULL
    AND ip NOT IN (SELECT ip_address FROM wh_locations WHERE ip_address IS NOT NULL) GROUP BY 1) GROUP BY f
),
banners AS (
  SELECT f, count(*) AS n FROM (SELECT banner_name, banner_size, min(fetch_id) AS f FROM s p
    WHERE banner_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_banners b WHERE b.banner_name = p.banner_name
      AND coalesce(b.banner_size, '') = coalesce(p.banner_size, '')) GROUP BY 1, 2) GROUP BY f
),
contents AS (
  SELECT f, count(*) AS n FROM (SELECT url, min(fetch_id) AS f FROM s WHERE url IS NOT NULL
    AND url NOT IN (SELECT url FROM wh_content WHERE url IS NOT NULL) GROUP BY 1) GROUP BY f
),
facts AS (SELECT fetch_id AS f, count(*) AS n FROM ({_FIRST_FETCH_FACTS}) GROUP BY 1),
fetched AS (SELECT fetch_id AS f, count(*) AS n FROM banner_feed GROUP BY 1),
calls AS (SELECT DISTINCT fetch_id FROM fetch_log)
SELECT c.fetch_id, coalesce(fetched.n, 0) AS fetched, coalesce(fetched.n, 0) AS staged,
       coalesce(users.n, 0) AS users, coalesce(locations.n, 0) AS locations, coalesce(banners.n, 0) AS banners,
       coalesce(contents.n, 0) AS contents, coalesce(facts.n, 0) AS facts
FROM calls c
LEFT JOIN fetched ON fetched.f = c.fetch_id LEFT JOIN users ON users.f = c.fetch_id
LEFT JOIN locations ON locations.f = c.fetch_id LEFT JOIN banners ON banners.f = c.fetch_id
LEFT JOIN contents ON contents.f = c.fetch_id LEFT JOIN facts ON facts.f = c.fetch_id
"""

CALENDAR_EXTEND_SQL = f"""
SELECT {R.calendar_columns('d')} FROM (
  SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d
) WHERE {R.date_key('d')} NOT IN (SELECT time_sk FROM wh_calendar WHERE time_sk IS NOT NULL)
"""

_LATEST_FACTS = _facts_sql(f"fetch_id DESC, {R.FACT_ORDER}", False, _IN_CALENDAR)
_VALUES = [c for c in FACT_COLUMNS if c != "event_id"]

FACT_CORRECTIONS_SQL = f"""
WITH f AS ({_LATEST_FACTS}),
copies AS (SELECT event_id, count(*) AS n FROM wh_events GROUP BY 1)
SELECT f.event_id, CASE WHEN c.n IS NULL THEN 'inserted' ELSE 'updated' END AS action, {", ".join("f." + c for c in _VALUES)}
FROM f LEFT JOIN copies c USING (event_id)
WHERE NOT (coalesce(c.n, 0) = 1 AND EXISTS (
  SELECT 1 FROM wh_events w WHERE w.event_id = f.event_id AND {" AND ".join(f"w.{c} IS NOT DISTINCT FROM f.{c}" for c in _VALUES)}
))
"""

DAILY_SUMMARY_REFRESH_SQL = f"""
WITH new AS ({LOAD_FACT_EVENTS_SQL}),
facts AS (SELECT {", ".join(FACT_COLUMNS)} FROM new UNION ALL SELECT {", ".join(FACT_COLUMNS)} FROM wh_events)
SELECT event_date, banner_sk, count(*) AS events, count(*) FILTER (event_name = 'impression') AS impressions,
       count(*) FILTER (event_name = 'click') AS clicks, count(DISTINCT user_sk) AS users,
       coalesce(sum(unit_value) FILTER (unit_name = 'seconds'), 0.0) AS dwell_seconds
FROM facts WHERE EXISTS (SELECT 1 FROM new WHERE new.event_date IS NOT DISTINCT FROM facts.event_date)
GROUP BY event_date, banner_sk
"""
