"""Typed reads of the feed, the API call log, landed files and a warehouse snapshot.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
Every read passes its schema, so column pruning and filter pushdown reach the
scan and nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adstar import schemas

# What a stream reads in one micro-batch, so that a backlog of any size is worked off in bounded steps.
BYTES_PER_TRIGGER = 1 << 30

TABLE_SCHEMAS = {
    "banner_feed": schemas.BANNER_FEED,
    "fetch_log": schemas.FETCH_LOG,
    "landing_files": schemas.LANDING_FILES,
    **{name: schemas.nullable(s) for name, s in schemas.SNAPSHOT.items()},
}


def read_table(spark: SparkSession, tables_dir: str | os.PathLike, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables with its declared schema."""
    folder = os.fspath(tables_dir).rstrip("/")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str | os.PathLike, name: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Read table ``name`` as a stream of its files, about ``bytes_per_trigger`` (one file at least) in a micro-batch."""
    folder = os.fspath(tables_dir).rstrip("/")
    # A stream takes a folder or a pattern; the pattern also matches a table that is one file.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(f"{folder}/{name}.parque[t]")


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def banner_feed(self) -> DataFrame:
        return self.read("banner_feed")

    @property
    def fetch_log(self) -> DataFrame:
        return self.read("fetch_log")

    @property
    def landing_files(self) -> DataFrame:
        return self.read("landing_files")

    @property
    def wh_users(self) -> DataFrame:
        return self.read("wh_users")

    @property
    def wh_locations(self) -> DataFrame:
        return self.read("wh_locations")

    @property
    def wh_content(self) -> DataFrame:
        return self.read("wh_content")

    @property
    def wh_banners(self) -> DataFrame:
        return self.read("wh_banners")

    @property
    def wh_calendar(self) -> DataFrame:
        return self.read("wh_calendar")

    @property
    def wh_events(self) -> DataFrame:
        return self.read("wh_events")

    def snapshot(self) -> dict[str, DataFrame]:
        """The warehouse snapshot tables under their warehouse names."""
        return {schemas.SNAPSHOT_TO_WAREHOUSE[n]: self.read(n) for n in schemas.SNAPSHOT}
