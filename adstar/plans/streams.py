"""Stream jobs over the table of landed files: each runs until all files present are consumed.

With ``state_dir``, a folder that all executors reach, a job keeps its progress and results there.  Called
again with the same folder, it goes on where it stopped.  Without one, it starts anew in a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstar.schemas import FACT_COLUMNS
from adstar.session import scratch_dir
from adstar.sources.tables import BYTES_PER_TRIGGER, Tables, stream_table
from adstar.sources.warehouse import Warehouse
from adstar.streaming import landing


def landing_stream_load(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Load the landed files on top of the warehouse as they arrive; the facts inserted."""
    state = state_dir or scratch_dir(spark, "landing_stream_load")
    wh = Warehouse(spark, f"{state}/warehouse", Tables(spark, tables_dir).snapshot()).create()
    files = stream_table(spark, tables_dir, "landing_files", bytes_per_trigger)
    landing.stream_landing_files(spark, files, wh, f"{state}/progress", f"{wh.root}/quarantine").awaitTermination()
    return wh.added("fact_events").select(*FACT_COLUMNS)


def stream_daily_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Events per day and event name over all landed files, counted as they arrive."""
    state, files = state_dir or scratch_dir(spark, "daily_counts"), stream_table(spark, tables_dir, "landing_files")
    landing.stream_daily_counts(spark, files, f"{state}/counts", f"{state}/progress").awaitTermination()
    return spark.read.schema("event_date date, event string, rows bigint").parquet(f"{state}/counts")


def stream_dedupe_events(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each event id of the landed files once, with its first file and number of copies."""
    state, files = state_dir or scratch_dir(spark, "event_ids"), stream_table(spark, tables_dir, "landing_files")
    landing.stream_dedupe_events(spark, files, f"{state}/ids", f"{state}/progress").awaitTermination()
    return landing.deduped_events(spark, f"{state}/ids")
