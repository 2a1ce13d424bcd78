"""Reports that show each cleaning rule on the distinct raw values of the feed.

These let a data team review what the cleaning step does to every value it
meets: one row per distinct raw text with its cleaned result and, where useful,
how many feed rows carry it.  Distinct values are found with a partial
aggregate, so a value on a third of the rows costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions import (
    banner_key, banner_name, banner_size, category_levels, event_unit, parse_double,
    parse_event_timestamp, parse_long, standardize_city, standardize_country,
    surrogate_key, timestamp_malformed, title_case,
)
from adstar.operators.cleaning import clean_events
from adstar.plans import duckdb_rules as R
from adstar.sources.tables import Tables


def clean_feed_rows(feed: DataFrame) -> DataFrame:
    """Every feed row as one typed staging row, with its fetch id."""
    return clean_events(feed, keep=("fetch_id",))


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw feed cleaned: units, banner parts, category levels, places, numbers."""
    return clean_feed_rows(Tables(spark, tables_dir).banner_feed)


def _value_counts(feed: DataFrame, column: str) -> DataFrame:
    return feed.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def event_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement unit of each raw event name (null included), with its row count."""
    counts = _value_counts(Tables(spark, tables_dir).banner_feed, "event")
    return counts.select("event", event_unit("event").alias("unit_name"), "rows")


def banner_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banner name and size of each distinct banner id."""
    counts = _value_counts(Tables(spark, tables_dir).banner_feed, "banner_id").where(F.col("banner_id").isNotNull())
    return counts.select(
        "banner_id", banner_name("banner_id").alias("banner_name"), banner_size("banner_id").alias("banner_size"), "rows",
    )


def category_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three levels of each distinct category path."""
    values = Tables(spark, tables_dir).banner_feed.select("category").where(F.col("category").isNotNull()).distinct()
    l1, l2, l3 = category_levels("category")
    return values.select("category", l1.alias("category_l1"), l2.alias("category_l2"), l3.alias("category_l3"))


def country_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard country of each distinct raw country text."""
    values = Tables(spark, tables_dir).banner_feed.select(F.col("country").alias("country_raw"))
    values = values.where(F.col("country_raw").isNotNull()).distinct()
    return values.select("country_raw", standardize_country("country_raw").alias("country"))


def city_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard city of each distinct raw city text."""
    values = Tables(spark, tables_dir).banner_feed.select(F.col("city").alias("city_raw"))
    values = values.where(F.col("city_raw").isNotNull()).distinct()
    return values.select("city_raw", standardize_city("city_raw").alias("city"))


def title_case_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title case of each distinct country or city text."""
    feed = Tables(spark, tables_dir).banner_feed
    texts = feed.select(F.explode(F.array("country", "city")).alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", title_case("text").alias("titled"))


def id_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient 64-bit id of each distinct id text."""
    values = Tables(spark, tables_dir).banner_feed.select(F.col("id").alias("id_text"))
    values = values.where(F.col("id_text").isNotNull()).distinct()
    return values.select("id_text", parse_long("id_text").alias("id"))


def number_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient double of each distinct amount or sentiment text."""
    feed = Tables(spark, tables_dir).banner_feed
    texts = feed.select(F.explode(F.array("amount", "sentiment")).alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_double("text").alias("value"))


def timestamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-free timestamp of each distinct issue_date text, and whether the text is malformed."""
    values = Tables(spark, tables_dir).banner_feed.select("issue_date").where(F.col("issue_date").isNotNull()).distinct()
    return values.select(
        "issue_date",
        parse_event_timestamp("issue_date").alias("event_timestamp"),
        timestamp_malformed("issue_date").alias("malformed"),
    )


def natural_key_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys of every distinct user id, IP address and URL in the feed."""
    feed = Tables(spark, tables_dir).banner_feed
    kinds = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("unity_user_id").alias("natural_key")),
        F.struct(F.lit("ip").alias("kind"), F.col("ip").alias("natural_key")),
        F.struct(F.lit("url").alias("kind"), F.col("url").alias("natural_key")),
    )
    keys = feed.select(F.inline(kinds)).where(F.col("natural_key").isNotNull()).distinct()
    return keys.select("kind", "natural_key", surrogate_key("natural_key").alias("surrogate_key"))


def banner_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate key of every banner name and size pair of the cleaned feed."""
    feed = Tables(spark, tables_dir).banner_feed.select("banner_id")
    pairs = feed.select(banner_name("banner_id").alias("banner_name"), banner_size("banner_id").alias("banner_size"))
    counts = pairs.where(F.col("banner_name").isNotNull()).groupBy("banner_name", "banner_size").agg(
        F.count(F.lit(1)).alias("rows"),
    )
    return counts.select("banner_name", "banner_size", banner_key("banner_name", "banner_size").alias("banner_sk"), "rows")


# -- reference SQL (DuckDB, over the same tables registered as views) ----------------------

CLEAN_FEED_SQL = R.CLEAN_FEED

EVENT_UNITS_SQL = f"SELECT event, {R.unit('event')} AS unit_name, count(*) AS rows FROM banner_feed GROUP BY event"

BANNER_SPLIT_SQL = f"""
SELECT banner_id, {R.banner_name('banner_id')} AS banner_name, {R.banner_size('banner_id')} AS banner_size,
       count(*) AS rows
FROM banner_feed WHERE banner_id IS NOT NULL GROUP BY banner_id
"""

CATEGORY_SPLIT_SQL = f"""
SELECT category, {R.category('category', 1)} AS category_l1, {R.category('category', 2)} AS category_l2,
       {R.category('category', 3)} AS category_l3
FROM (SELECT DISTINCT category FROM banner_feed WHERE category IS NOT NULL)
"""

COUNTRY_STANDARDIZE_SQL = f"""
SELECT country_raw, {R.country('country_raw')} AS country
FROM (SELECT DISTINCT country AS country_raw FROM banner_feed WHERE country IS NOT NULL)
"""

CITY_STANDARDIZE_SQL = f"""
SELECT city_raw, {R.city('city_raw')} AS city
FROM (SELECT DISTINCT city AS city_raw FROM banner_feed WHERE city IS NOT NULL)
"""

TITLE_CASE_PLACES_SQL = f"""
SELECT text, {R.title('text')} AS titled FROM (
  SELECT country AS text FROM banner_feed WHERE country IS NOT NULL
  UNION SELECT city FROM banner_feed WHERE city IS NOT NULL
)
"""

ID_PARSE_SQL = f"""
SELECT id_text, {R.parse_long('id_text')} AS id
FROM (SELECT DISTINCT id AS id_text FROM banner_feed WHERE id IS NOT NULL)
"""

NUMBER_PARSE_SQL = f"""
SELECT text, {R.parse_double('text')} AS value FROM (
  SELECT amount AS text FROM banner_feed WHERE amount IS NOT NULL
  UNION SELECT sentiment FROM banner_feed WHERE sentiment IS NOT NULL
)
"""

TIMESTAMP_PARSE_SQL = f"""
SELECT issue_date, {R.parse_ts('issue_date')} AS event_timestamp, {R.malformed('issue_date')} AS malformed
FROM (SELECT DISTINCT issue_date FROM banner_feed WHERE issue_date IS NOT NULL)
"""

NATURAL_KEY_HASHES_SQL = f"""
SELECT kind, natural_key, {R.sk('natural_key')} AS surrogate_key FROM (
  SELECT DISTINCT 'user' AS kind, unity_user_id AS natural_key FROM banner_feed WHERE unity_user_id IS NOT NULL
  UNION SELECT DISTINCT 'ip', ip FROM banner_feed WHERE ip IS NOT NULL
  UNION SELECT DISTINCT 'url', url FROM banner_feed WHERE url IS NOT NULL
)
"""

BANNER_KEYS_SQL = f"""
SELECT banner_name, banner_size, {R.banner_sk('banner_name', 'banner_size')} AS banner_sk, count(*) AS rows
FROM (SELECT {R.banner_name('banner_id')} AS banner_name, {R.banner_size('banner_id')} AS banner_size FROM banner_feed)
WHERE banner_name IS NOT NULL GROUP BY ALL
"""
