"""One load for API calls and landed files together, in order of arrival.

A unit is one API call or one landed file.  All pending units are planned at
once, with the outcome of loading one after another.  The steps are ordered so
that a run may stop anywhere and be repeated: what each unit brings is recorded
before its facts are stored, and files are moved to the archive last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.operators.cleaning import clean_events
from adstar.operators.loading import TARGETS, LoadPlan, plan_load, write_load
from adstar.schemas import RAW_FIELDS
from adstar.session import materialize
from adstar.sources.payloads import explode_payloads, parse_payload, quarantined_payloads
from adstar.sources.warehouse import Warehouse

UNITS = "source string, unit string, arrived_at timestamp_ntz, outcome string, events bigint, new_facts bigint"
ARCHIVE = "file_name string, landed_at timestamp_ntz, body string"
QUARANTINE = "file_name string, landed_at timestamp_ntz, reason string"

# Units are loaded in this order: by arrival, calls before files, then by fetch id or file name.
ARRIVAL = ("arrived_at", "source", "fetch_id", "file_name")


def add_unlisted(warehouse: Warehouse, table: str, schema: str, rows: DataFrame, key: list[str]) -> None:
    """Append the rows whose ``key`` the table doesn't list yet; makes the table on first use."""
    path, spark = warehouse.path(table), warehouse.spark
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    rows.join(stored.select(*key), key, "left_anti").select(*stored.columns).write.mode("append").parquet(path)


def pending_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Landed files that no earlier run has moved to the archive."""
    spark, path = warehouse.spark, warehouse.path("landing_archive")
    spark.createDataFrame([], ARCHIVE).write.mode("ignore").parquet(path)
    return files.join(spark.read.schema(ARCHIVE).parquet(path).select("file_name"), "file_name", "left_anti")


def load_arrivals(warehouse: Warehouse, calls: DataFrame, feed: DataFrame, files: DataFrame) -> DataFrame:
    """Load API calls (``calls`` with their rows in ``feed``) and landed ``files``; one row per unit.

    A call failed if its status is not 200, a file if it is no JSON array of
    objects.  Failed units load nothing.  Beside the star schema, the warehouse
    gets the tables ``ingest_units`` (this function's result),
    ``landing_quarantine`` (failed files with the reason) and
    ``landing_archive`` (all other files, unchanged).  Repeating the load, also
    after a stop, inserts nothing twice and keeps the first record of a unit.
    """
    spark = warehouse.spark
    files = pending_files(warehouse, files)
    # Rows of one call are copies of each other.
    calls = calls.groupBy("fetch_id").agg(F.min("finished_at").alias("arrived_at"), F.coalesce(F.min("http_status") == 200, F.lit(False)).alias("ok"))
    called = feed.join(calls.where("ok").select("fetch_id", "arrived_at"), "fetch_id")
    called = called.select("arrived_at", F.lit("api").alias("source"), "fetch_id", F.lit(None).cast("string").alias("file_name"), *RAW_FIELDS)
    landed = explode_payloads(files, keep=("file_name", "landed_at"))
    landed = landed.select(F.col("landed_at").alias("arrived_at"), F.lit("file").alias("source"), F.lit(None).cast("bigint").alias("fetch_id"), "file_name", *RAW_FIELDS)
    staged = materialize(clean_events(called.union(landed), keep=ARRIVAL), "arrivals")

    plan = plan_load(staged, warehouse.tables_for(staged), batch_order=list(ARRIVAL)).frames()
    plan["fact_events"] = materialize(plan["fact_events"], "new_facts")

    unit = F.coalesce(F.col("fetch_id").cast("string"), "file_name").alias("unit")
    events = staged.groupBy("source", unit).agg(F.count(F.lit(1)).alias("events"))
    gained = plan["fact_events"].select("_batch.*").groupBy("source", unit).agg(F.count(F.lit(1)).alias("new_facts"))
    units = calls.select(F.lit("api").alias("source"), F.col("fetch_id").cast("string").alias("unit"), "arrived_at", "ok").union(
        files.select(F.lit("file"), "file_name", "landed_at", parse_payload("body").isNotNull())
    )
    units = units.join(events, ["source", "unit"], "left").join(gained, ["source", "unit"], "left").fillna(0, ["events", "new_facts"])
    outcome = F.when(~F.col("ok"), "failed").when(F.col("events") == 0, "empty").otherwise("loaded")
    add_unlisted(warehouse, "ingest_units", UNITS, units.withColumn("outcome", outcome), ["source", "unit"])

    if not staged.isEmpty():  # an empty batch leaves staging as it is
        last = staged.agg(F.max(F.struct(*ARRIVAL)).alias("_last"))
        warehouse.overwrite_staging(staged.join(F.broadcast(last), F.struct(*ARRIVAL).eqNullSafe(F.col("_last")), "left_semi"))
    write_load(warehouse, LoadPlan(**{t: plan[t].drop("_batch") for t in TARGETS}))
    add_unlisted(warehouse, "landing_quarantine", QUARANTINE, quarantined_payloads(files, keep=("file_name", "landed_at")), ["file_name"])
    add_unlisted(warehouse, "landing_archive", ARCHIVE, files.where(parse_payload("body").isNotNull()), ["file_name"])
    return spark.read.schema(UNITS).parquet(warehouse.path("ingest_units"))
