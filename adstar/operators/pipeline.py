"""End-to-end loads: one batch, a replay of many fetches, a calendar fill, a rebuild.

``run_batch`` is the unit of work of the incremental pipeline: an empty batch
changes nothing; otherwise the batch is cleaned, replaces the staging table,
and is read back from staging (so cleaning runs once) before the five inserts.
``run_pipeline`` puts the extract step of payload files in front of it.

``load_fetches`` replays a feed of many fetches.  By default it plans all
fetches at once (``plan_load`` with the fetch id as batch order), which gives
the same tables as loading fetch after fetch; ``sequential=True`` performs the
literal fetch-by-fetch loop, which is much slower and serves as a check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.functions import CALENDAR_END, CALENDAR_START, calendar_rows, date_spine
from adstar.operators.cleaning import clean_events
from adstar.operators.loading import TARGETS, LoadError, LoadResult, latest_batch, plan_load, write_load
from adstar.session import materialize
from adstar.sources.payloads import json_feed_scan
from adstar.sources.warehouse import Warehouse

METRIC_COLUMNS = {
    "dim_user": "users",
    "dim_location": "locations",
    "dim_banner": "banners",
    "dim_content": "contents",
    "fact_events": "facts",
}


def fill_calendar(warehouse: Warehouse, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Add every day from ``start`` to ``end`` that the calendar lacks; existing days are untouched.

    Returns the inserted rows.  Repeating the fill inserts nothing.
    """
    spark = warehouse.spark
    existing = warehouse.read("dim_time").select(F.col("time_sk").alias("_have"))
    days = calendar_rows(date_spine(spark, start, end))
    new = materialize(days.join(existing, F.col("time_sk") == F.col("_have"), "left_anti"), "calendar_days")
    warehouse.append("dim_time", new)
    return new


def run_batch(warehouse: Warehouse, raw: DataFrame, on_error: str = "null") -> LoadResult | None:
    """Load one raw batch (the 14 text fields) into the warehouse; None when the batch is empty."""
    try:
        if raw.isEmpty():
            return None
        staged = clean_events(raw)
        warehouse.overwrite_staging(staged)
    except Exception as exc:
        raise LoadError("stage", exc) from exc
    staged = warehouse.read("staging_raw_events")
    return write_load(warehouse, plan_load(staged, warehouse.tables_for(staged), on_error=on_error))


def run_pipeline(warehouse: Warehouse, payload_paths: str | list[str], on_error: str = "null") -> dict[str, int]:
    """Extract, stage and transform one fetch delivered as payload files.

    Extract fails the whole run, naming the stage, when a file is not a JSON
    array of objects, so that a cut-off response never half-loads; an empty
    payload changes nothing.  Returns the rows fetched and inserted per target.
    """
    spark = warehouse.spark
    try:
        raw = materialize(json_feed_scan(spark, payload_paths).drop("file_path"), "payloads")
        fetched = raw.count()
    except Exception as exc:
        raise LoadError("extract", exc) from exc
    result = run_batch(warehouse, raw, on_error)
    counts = {"fetched": fetched}
    if result is not None:
        counts.update(result.inserted)
    return counts


@dataclass
class ReplayResult:
    """Per-batch counts, and the fact rows a set-wise replay inserted (None for the loop)."""

    metrics: DataFrame
    facts: DataFrame | None


def batch_metrics(per_batch: dict[str, DataFrame], batch_column: str, batches: DataFrame) -> DataFrame:
    """One row per batch of ``batches``: rows inserted per target, 0 when none."""
    out = batches
    for target in TARGETS:
        counts = per_batch[target].select(
            F.col("_batch").alias("_b"), F.col("rows").alias(METRIC_COLUMNS[target]),
        )
        out = out.join(counts, F.col(batch_column) == F.col("_b"), "left").drop("_b")
    return out.fillna(0, subset=list(METRIC_COLUMNS.values()))


def record_metrics(warehouse: Warehouse, metrics: DataFrame, batch_column: str) -> None:
    """Add the batches that the ``load_metrics`` table doesn't list yet."""
    path = f"{warehouse.root}/load_metrics"
    metrics.limit(0).write.mode("ignore").parquet(path)
    listed = warehouse.spark.read.schema(metrics.schema).parquet(path).select(F.col(batch_column).alias("_listed"))
    new = metrics.join(listed, F.col(batch_column) == F.col("_listed"), "left_anti")
    materialize(new, "load_metrics").write.mode("append").parquet(path)


def plan_replay(staged: DataFrame, tables: dict[str, DataFrame], batch_column: str, on_error: str = "null"):
    """Plan a replay of many batches: what each target gains, tagged with the batch that brings it."""
    return plan_load(staged, tables, batch_order=[batch_column], on_error=on_error)


def load_fetches(
    warehouse: Warehouse,
    feed: DataFrame,
    batch_column: str = "fetch_id",
    on_error: str = "null",
    sequential: bool = False,
    calls: DataFrame | None = None,
) -> ReplayResult:
    """Load a feed of many fetches in ascending ``batch_column`` order on top of the warehouse.

    Staging ends up holding the cleaned rows of the last non-empty fetch.  The
    ``load_metrics`` table of the warehouse root gets one row per fetch with its
    counts.  ``calls`` lists all fetches (column ``batch_column``), so that empty
    and failed ones are recorded with zeros.  A rerun, or a resume after a
    failure, inserts nothing twice and keeps the counts recorded before.
    """
    if sequential:
        return _load_fetches_one_by_one(warehouse, feed, batch_column, on_error)
    # Clean once and materialize: the five plans below all read the cleaned rows.
    staged = materialize(clean_events(feed, keep=(batch_column,)), "cleaned_feed")
    warehouse.overwrite_staging(latest_batch(staged, batch_column))
    plan = plan_replay(staged, warehouse.tables_for(staged), batch_column, on_error)
    result = write_load(warehouse, plan)
    fetched = staged.groupBy(batch_column).agg(F.count(F.lit(1)).alias("fetched"))
    if calls is not None:
        fetched = calls.select(batch_column).union(fetched.select(batch_column)).distinct().join(fetched, batch_column, "left").fillna(0, subset=["fetched"])
    metrics = batch_metrics(result.per_batch, batch_column, fetched.withColumn("staged", F.col("fetched")))
    record_metrics(warehouse, metrics, batch_column)
    return ReplayResult(metrics, result.written["fact_events"].drop("_batch"))


def _load_fetches_one_by_one(warehouse: Warehouse, feed: DataFrame, batch_column: str, on_error: str) -> ReplayResult:
    spark = warehouse.spark
    # The list of fetch ids is metadata (one value per API call), not event data.
    batches = [r[0] for r in feed.select(batch_column).distinct().orderBy(batch_column).collect()]
    rows = []
    for b in batches:
        raw = feed.where(F.col(batch_column) == b)
        fetched = raw.count()
        result = run_batch(warehouse, raw, on_error)
        counts = {METRIC_COLUMNS[t]: 0 for t in TARGETS}
        if result is not None:
            counts = {METRIC_COLUMNS[t]: n for t, n in result.inserted.items()}
        rows.append({batch_column: b, "fetched": fetched, "staged": fetched if result else 0, **counts})
    schema = f"{batch_column} bigint, fetched bigint, staged bigint, " + ", ".join(
        f"{c} bigint" for c in METRIC_COLUMNS.values()
    )
    metrics = spark.createDataFrame(rows, schema)
    return ReplayResult(metrics, None)
