"""URL filters with dated lists: each capture is judged by the entries active when it was fetched.

A list changes over time: entries are added, removed and added again.  Those dated changes become
validity periods, and a capture matches a period by pattern and time.  A pattern is a domain
(``example.com``, its subdomains included) or a host with a leading path (``example.com/shop``, whole
path segments).  Case counts in paths, not in hosts.  The most specific active entry decides; between
equals, a block.

Everything is joins and built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)"
#: Copies of the periods that share out the captures of one domain.
SALTS = 8


def url_patterns(url: str | Column) -> Column:
    """All patterns that cover a URL: its domains and its leading paths; none for null or without a host."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.+$", "")
    labels, steps = F.split(host, r"\."), F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/")))
    return F.when(host != "", F.concat(domains, F.when(F.size(steps) > 0, paths).otherwise(F.array().cast("array<string>"))))


def active_periods(changes: DataFrame) -> DataFrame:
    """Periods in which list entries hold, from their dated changes.

    ``changes``: ``list_name``, ``pattern``, ``blocks`` (false for an entry that allows), ``changed_at``
    and ``active`` (false where the entry was removed).  A change holds from its time until the entry's
    next one, or without end.  Of changes at the same time the removal counts, then the block.  Rows
    without a pattern or time are left out.
    """
    host, path = F.regexp_extract("pattern", "^[^/]*", 0), F.regexp_replace("pattern", "^[^/]*", "")
    known = changes.where("pattern is not null and changed_at is not null and active is not null").withColumn("pattern", F.concat(F.lower(host), path))
    known = known.groupBy("list_name", "pattern", "changed_at").agg(F.min("active").alias("active"), F.max(F.coalesce("blocks", F.lit(True))).alias("blocks"))
    following = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    periods = known.withColumn("until", F.lead("changed_at").over(following)).where("active")
    return periods.select("list_name", "pattern", "blocks", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, changes: DataFrame, key: str = "page_id", url: str = "url", time: str = "fetched_at") -> DataFrame:
    """Add ``blocked``, ``list_name`` and ``pattern`` to every capture: the entry that decided, if any.

    A capture without a URL, host or time matches nothing and isn't blocked.  Repeated captures are
    judged alike, each in its own row.  Columns that have the names of the new ones are replaced.
    """
    captures = captures.drop("blocked", "list_name", "pattern")
    row = F.xxhash64(key, url, time)
    asked = captures.select(F.col(key).alias("_key"), row.alias("_row"), F.col(time).alias("_at"), F.explode(url_patterns(url)).alias("_pattern")).distinct()
    asked = asked.withColumn("_salt", F.pmod(F.col("_row"), F.lit(SALTS)))
    periods = active_periods(changes).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    held = (F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    met = asked.join(periods, (F.col("_pattern") == F.col("pattern")) & (asked["_salt"] == periods["_salt"]) & held)
    strength = F.struct(F.instr("pattern", "/") > 0, F.length("pattern"), F.col("blocks"), F.col("list_name"), F.col("pattern"))
    best = met.groupBy("_key", "_row").agg(F.max(strength).alias("_best"))
    joined = captures.withColumn("_own", row).join(best, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_own") == F.col("_row")), "left")
    return joined.select(
        *[captures[c] for c in captures.columns],
        F.coalesce("_best.blocks", F.lit(False)).alias("blocked"), F.col("_best.list_name").alias("list_name"), F.col("_best.pattern").alias("pattern"),
    )
