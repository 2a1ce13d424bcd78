"""Structured Streaming over a landing folder of JSON payload files.

Each file is one payload (a JSON array of event objects).  The file source
reads every new file once, in modification-time order, and records its
progress in the checkpoint folder, so a stopped stream resumes where it
stopped.  Files are read whole (``wholetext``); a file that is not a JSON array
of objects is written to a quarantine table and loads nothing.

Three streams are provided:

* ``stream_landing_files`` loads each micro-batch into the warehouse with the
  same rules as a fetch-by-fetch feed load, files ordered by arrival time then
  name.  Every write anti-joins against what is stored, so a micro-batch that
  is replayed after a crash inserts nothing twice.
* ``stream_daily_counts`` keeps running counts per event day and event name in
  Spark's state store and rewrites a small result table each micro-batch.
* ``stream_dedupe_events`` emits each parsed event id once, with the first file
  that held it, and counts its copies.

Files may reach the stream out of order.  The first file by arrival time still decides what is stored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adstar.functions import parse_event_timestamp, parse_long
from adstar.operators.cleaning import clean_events
from adstar.operators.facts import chosen_events, fact_rows
from adstar.operators.loading import plan_load, write_load
from adstar.schemas import FACT_COLUMNS
from adstar.session import materialize, temporary_tables
from adstar.sources.payloads import explode_payloads, quarantined_payloads
from adstar.sources.warehouse import Warehouse

# Files per micro-batch: bounds the work of one batch; order within a batch is by arrival time, then name.
DEFAULT_FILES_PER_TRIGGER = 1000


def relative_name(file_path: Column, landing_dir: str) -> Column:
    """The file's path relative to the landing folder, whatever scheme prefix Spark reports.

    Spark reports paths as URLs, in which a space reads ``%20``; a plus sign stands for itself.
    """
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", landing_dir.rstrip("/"))
    name = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    return F.regexp_replace(name, "^.*?" + re.escape(root) + "/", "")


def landing_stream(
    spark: SparkSession, landing_dir: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream of landed files: ``file_name`` (relative), ``landed_at`` (modification time), ``body``.

    With ``archive_dir``, the file source moves consumed files there once a later
    micro-batch has committed, keeping the landing folder small.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        # Files are processed in arrival order; none is too old to be picked up.
        .option("maxFileAge", "36500d")
    )
    if archive_dir is not None:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    raw = reader.load(landing_dir)
    return raw.select(
        relative_name(F.col("_metadata.file_path"), landing_dir).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def _files(spark: SparkSession, landing: str | DataFrame, files_per_trigger: int, archive_dir: str | None = None) -> DataFrame:
    """A landing folder as a stream; a stream of ``file_name``, ``landed_at`` and ``body`` is taken as it is."""
    return landing_stream(spark, landing, files_per_trigger, archive_dir) if isinstance(landing, str) else landing


QUARANTINE_SCHEMA = "file_name string, landed_at timestamp, reason string"


def _quarantine(files: DataFrame, path: str, spark: SparkSession) -> None:
    """Append the batch's unparseable files to the quarantine table, each file once."""
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("ignore").parquet(path)
    seen = spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(F.col("file_name").alias("_seen"))
    bad = quarantined_payloads(files, keep=("file_name", "landed_at")).withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    bad.join(seen, F.col("file_name") == F.col("_seen"), "left_anti").write.mode("append").parquet(path)


def load_landed_files(files: DataFrame, warehouse: Warehouse, quarantine_path: str, on_error: str = "null") -> None:
    """Load a set of landed files into the warehouse, earliest file first for each key."""
    spark = warehouse.spark
    with temporary_tables(spark):
        _load_landed_files(spark, files, warehouse, quarantine_path, on_error)


def _load_landed_files(spark: SparkSession, files: DataFrame, warehouse: Warehouse, quarantine_path: str, on_error: str) -> None:
    _quarantine(files, quarantine_path, spark)
    events = explode_payloads(files, keep=("file_name", "landed_at")).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    staged = materialize(clean_events(events, keep=("file_name", "landed_at")), "landed_batch")
    if staged.isEmpty():
        return
    files = staged.agg(F.min(F.struct(*ARRIVAL)).alias("first"), F.max(F.struct(*ARRIVAL)).alias("last"))
    warehouse.overwrite_staging(staged.join(F.broadcast(files), F.struct(*ARRIVAL) == F.col("last"), "left_semi"))
    plan = plan_load(staged, warehouse.tables_for(staged), batch_order=list(ARRIVAL), on_error=on_error)
    # Which file each fact came from is stored first, so that no fact is ever without it.
    origins, loaded = _own_table(warehouse, "fact_origins", ORIGINS), _own_table(warehouse, "landed_batches", LANDED_BATCHES)
    plan.fact_events = materialize(plan.fact_events, "landed_facts")
    plan.fact_events.select("event_id", "_batch.*").write.mode("append").parquet(warehouse.path("fact_origins"))
    write_load(warehouse, plan)
    if not loaded.agg(F.max("last").alias("before")).join(F.broadcast(files), F.col("first") < F.col("before")).isEmpty():
        _let_first_files_win(warehouse, staged, origins, on_error)
    files.write.mode("append").parquet(warehouse.path("landed_batches"))


# Files are loaded in this order.
ARRIVAL = ("landed_at", "file_name")
ORIGINS = "event_id bigint, landed_at timestamp_ntz, file_name string"
LANDED_BATCHES = "first struct<landed_at: timestamp_ntz, file_name: string>, last struct<landed_at: timestamp_ntz, file_name: string>"


def _own_table(warehouse: Warehouse, table: str, schema: str) -> DataFrame:
    warehouse.spark.createDataFrame([], schema).write.mode("ignore").parquet(warehouse.path(table))
    return warehouse.spark.read.schema(schema).parquet(warehouse.path(table))


def _let_first_files_win(warehouse: Warehouse, staged: DataFrame, origins: DataFrame, on_error: str) -> None:
    """Replace facts whose event also stands in a file of this batch that landed before the one they came from.

    Only needed if a batch holds files that landed before those of an earlier batch.  Facts that were
    there before the stream stay, and dimension members keep the attributes stored first.  Only the days
    concerned are rewritten.
    """
    stored = origins.groupBy("event_id").agg(F.min(F.struct(*ARRIVAL)).alias("_stored"))
    chosen = fact_rows(chosen_events(staged, list(ARRIVAL)), warehouse.read("dim_time"), on_error)
    better = materialize(chosen.join(stored, "event_id").where(F.col("_batch") < F.col("_stored")).drop("_stored"), "earlier_facts")
    if better.isEmpty():
        return
    facts, ids = warehouse.added("fact_events"), better.select("event_id")
    days = facts.join(ids, "event_id", "left_semi").select("event_date").union(better.select("event_date")).distinct()
    concerned = facts.join(F.broadcast(days.withColumnRenamed("event_date", "_day")), F.col("event_date").eqNullSafe(F.col("_day")), "left_semi")
    kept = concerned.join(ids, "event_id", "left_anti")
    warehouse.rewrite_fact_days(kept.select(*FACT_COLUMNS).union(better.select(*FACT_COLUMNS)), days)
    better.select("event_id", "_batch.*").write.mode("append").parquet(warehouse.path("fact_origins"))


def stream_landing_files(
    spark: SparkSession,
    landing: str | DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    quarantine_path: str,
    available_now: bool = True,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    archive_dir: str | None = None,
) -> StreamingQuery:
    """Start loading landed files into the warehouse; progress lives in ``checkpoint_dir``.

    ``landing`` is a folder or a stream of landed files.  ``archive_dir`` moves
    consumed files out of the folder.
    """
    files = _files(spark, landing, files_per_trigger, archive_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_landed_files(batch, warehouse, quarantine_path)

    writer = files.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_events(files: DataFrame) -> DataFrame:
    """Event objects of landed files with their day and parsed id."""
    events = explode_payloads(files, keep=("file_name", "landed_at"))
    return events.select(
        "file_name", "landed_at", "event",
        F.to_date(parse_event_timestamp("issue_date")).alias("event_date"),
        parse_long("id").alias("parsed_id"),
    )


def stream_daily_counts(
    spark: SparkSession, landing: str | DataFrame, output_path: str, checkpoint_dir: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Running counts of parsed events per event day and event name, kept in a small result table.

    The counts live in the state store (one entry per day and event name), so
    late files add to old days; each micro-batch rewrites the complete result.
    """
    counts = landed_events(_files(spark, landing, files_per_trigger)).groupBy("event_date", "event").agg(
        F.count(F.lit(1)).alias("rows"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


ID_UPDATES = "id bigint, landed_at timestamp_ntz, first_file string, copies bigint, is_new boolean, query string, batch bigint"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, so that it may outgrow the executors' memory."""
    option = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(option)
    spark.conf.set(option, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(option, before)


def stream_dedupe_events(
    spark: SparkSession, landing: str | DataFrame, output_dir: str, checkpoint_dir: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Emit each parsed event id once, with the first file (arrival time, then name) that held it.

    The ids live in the state store.  A micro-batch looks up its own ids alone, however many came before.
    It writes one row per id to a folder of its own, with the id's first file and copies so far;
    ``is_new`` marks the row that emits the id.  A batch that runs again after a stop replaces its own
    folder, so no id is emitted twice and no copy is counted twice.  A new checkpoint over existing output
    starts a new stream, which knows no ids, and keeps what is there.
    """
    spark.createDataFrame([], ID_UPDATES).write.mode("ignore").partitionBy("query", "batch").parquet(output_dir)
    # Within a micro-batch, the current time is constant, and the same when the batch is repeated.
    events = landed_events(_files(spark, landing, files_per_trigger)).where("parsed_id is not null").withColumn("now", F.current_timestamp())
    ids = events.groupBy(F.col("parsed_id").alias("id")).agg(
        F.min(F.struct(F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), "file_name")).alias("first"), F.count(F.lit(1)).alias("copies"),
        (F.min("now") == F.max("now")).alias("is_new"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        query = json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
        updates = batch.select("id", "first.landed_at", F.col("first.file_name").alias("first_file"), "copies", "is_new")
        updates.write.mode("overwrite").parquet(f"{output_dir}/query={query}/batch={batch_id}")

    writer = ids.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_on_disk(spark):
        return writer.start()


def deduped_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """The emitted ids with their first file and total copies so far."""
    updates = spark.read.schema(ID_UPDATES).parquet(output_dir)
    latest = updates.groupBy("id", "query").agg(F.max(F.struct("batch", "landed_at", "first_file", "copies")).alias("latest"))
    return latest.groupBy("id").agg(
        F.min(F.struct("latest.landed_at", "latest.first_file"))["first_file"].alias("first_file"), F.sum("latest.copies").alias("copies"),
    )
