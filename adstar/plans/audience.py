"""Who saw what: how often banners reach the same users, and which pages share their readers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.operators.joins import hot_keys, lookup
from adstar.session import materialize
from adstar.sources.tables import Tables

# Users with the most pages, such as crawlers.  Each is one bit of a page's ``broad`` number.
BROAD_READERS = 8
RELATED = 10


def reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per banner and number of impressions, the users who saw it that often, and that often or more."""
    shown = Tables(spark, tables_dir).wh_events.where("event_name = 'impression' and user_sk is not null and banner_sk is not null")
    per_user = shown.groupBy("banner_sk", "user_sk").agg(F.count(F.lit(1)).alias("frequency"))
    users = per_user.groupBy("banner_sk", "frequency").agg(F.count(F.lit(1)).alias("users"))
    # One row per frequency that occurs: n of them take at least n * n / 2 impressions.
    upwards = Window.partitionBy("banner_sk").orderBy(F.desc("frequency"))
    return users.withColumn("users_at_least", F.sum("users").over(upwards))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page, the ten other pages whose readers overlap most with its own."""
    return most_shared(Tables(spark, tables_dir).wh_events)


def most_shared(events: DataFrame, keep: int = RELATED, broad_readers: int = BROAD_READERS) -> DataFrame:
    """For each ``content_sk``, the ``keep`` others with the most similar sets of readers (``user_sk``).

    Similarity is the share of common readers among all readers of either page; pairs with one common
    reader don't count.  The result is exact and doesn't depend on ``broad_readers``: these many users,
    those with the most pages, are not paired page by page.  Each page notes as bits which of them read it,
    and two pages compare their bits.
    """
    reads = materialize(events.where("user_sk is not null and content_sk is not null").select("user_sk", "content_sk").distinct(), "reads")
    most = reads.groupBy("user_sk").agg(F.count(F.lit(1)).alias("pages")).orderBy(F.desc("pages"), "user_sk").limit(broad_readers)
    broad = [row.user_sk for row in most.collect()]
    bit = reduce(lambda bits, i: F.when(F.col("user_sk") == broad[i], 1 << i).otherwise(bits), range(len(broad)), F.lit(0))
    pages = materialize(reads.groupBy("content_sk").agg(F.count(F.lit(1)).alias("readers"), F.sum(bit).alias("broad")), "pages")

    others = reads.where(~F.col("user_sk").isin(broad))
    others = lookup(others, {"content_sk": "content_sk"}, pages, ["readers", "broad"], ["user_sk"], hot_keys(others, {"page": ["content_sk"]})["page"])
    page = F.struct("content_sk", "readers", "broad")
    read = others.select("user_sk", page.alias("a")).join(others.select("user_sk", page.alias("b")), "user_sk")
    read = read.where("a.content_sk < b.content_sk").select("a", "b", F.lit(1).alias("common"))
    pairs = read.union(_shared_by_broad_readers(pages, keep, len(broad))).groupBy("a", "b").agg(F.sum("common").alias("common"))
    common = F.col("common") + F.bit_count(F.col("a.broad").bitwiseAND(F.col("b.broad")))
    pairs = pairs.withColumn("common", common).where("common >= 2")

    similarity = F.col("common") / (F.col("a.readers") + F.col("b.readers") - F.col("common"))
    both = F.explode(F.array(F.struct(F.col("a.content_sk"), F.col("b.content_sk").alias("related_sk")), F.struct(F.col("b.content_sk"), F.col("a.content_sk").alias("related_sk"))))
    ways = pairs.select(both.alias("way"), F.col("common").alias("common_users"), similarity.alias("similarity")).select("way.*", "common_users", "similarity")
    best = Window.partitionBy("content_sk").orderBy(F.desc("similarity"), F.desc("common_users"), "related_sk")
    ranked = ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    return ranked.select("content_sk", "rank", "related_sk", "common_users", "similarity")


def _shared_by_broad_readers(pages: DataFrame, keep: int, n_broad: int) -> DataFrame:
    """Pairs of pages that could be related through broad readers alone, with no other common reader counted.

    Among pages that share equally many broad readers with a page, those with the fewest readers are the
    most similar.  So each page needs only the first ``keep`` others for each number of shared readers.
    Pages read by the same broad readers have these in common: there are at most 2 ** n_broad such lists.
    """
    page = F.struct("content_sk", "readers", "broad")
    first = Window.partitionBy("broad").orderBy("readers", "content_sk")
    firsts = pages.where("bit_count(broad) >= 2").withColumn("n", F.row_number().over(first)).where(F.col("n") <= keep + 1)
    lists = firsts.select(page.alias("b"), F.explode(F.sequence(F.lit(1), F.lit((1 << n_broad) - 1 or 1))).alias("of"))
    lists = lists.withColumn("shared", F.bit_count(F.col("of").bitwiseAND(F.col("b.broad")))).where("shared >= 2")
    fewest = Window.partitionBy("of", "shared").orderBy("b.readers", "b.content_sk")
    lists = lists.withColumn("n", F.row_number().over(fewest)).where(F.col("n") <= keep + 1)
    # At most 2 ** n_broad * n_broad * (keep + 1) rows, whatever the number of pages.
    found = pages.select(page.alias("a")).join(F.broadcast(lists.select("of", "b")), F.col("a.broad") == F.col("of"))
    return found.where("a.content_sk <> b.content_sk").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(0).alias("common"))


# -- reference SQL (DuckDB, over the same tables registered as views) ----------------------

REACH_FREQUENCY_SQL = """
WITH f AS (
  SELECT banner_sk, user_sk, count(*) AS frequency FROM wh_events
  WHERE event_name = 'impression' AND user_sk IS NOT NULL AND banner_sk IS NOT NULL GROUP BY ALL
)
SELECT banner_sk, frequency, count(*) AS users,
       (SELECT count(*) FROM f g WHERE g.banner_sk = f.banner_sk AND g.frequency >= f.frequency) AS users_at_least
FROM f GROUP BY banner_sk, frequency
"""

RELATED_PAGES_SQL = """
WITH r AS (SELECT DISTINCT user_sk, content_sk FROM wh_events WHERE user_sk IS NOT NULL AND content_sk IS NOT NULL),
n AS (SELECT content_sk, count(*) AS readers FROM r GROUP BY 1),
c AS (
  SELECT a.content_sk, b.content_sk AS related_sk, count(*) AS common_users
  FROM r a JOIN r b ON a.user_sk = b.user_sk AND a.content_sk <> b.content_sk GROUP BY ALL HAVING count(*) >= 2
), s AS (
  SELECT c.*, common_users / (n.readers + m.readers - common_users) AS similarity
  FROM c JOIN n ON n.content_sk = c.content_sk JOIN n m ON m.content_sk = c.related_sk
)
SELECT content_sk, CAST(rank AS INTEGER) AS rank, related_sk, common_users, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY content_sk ORDER BY similarity DESC, common_users DESC, related_sk) AS rank FROM s
) WHERE rank <= 10
"""
