"""Parquet storage of the star schema under one root folder.

Tables live in ``<root>/<table>``.  Dimensions and facts are insert-only; the
staging table is replaced per batch; facts are partitioned by ``event_date``
and laid out within each day by user, content and banner keys: files hold ranges
of them, and rows are sorted, so that Parquet min/max statistics skip most data.  Every write of a table with a required key
fails the job when that key is null.

One writer per root is assumed: appends are idempotent under retry (each load
anti-joins against what is already stored) but not under concurrent writers.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adstar import schemas
from adstar.session import materialize
from adstar.sources.loaded_ids import LoadedIds, stored_among

FACT_SORT = ("event_date", "user_sk", "content_sk", "banner_sk")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LoadError(RuntimeError):
    """A load failed; ``stage`` names the step (extract, stage, or the target table)."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"{stage} failed: {cause}")
        self.stage = stage
        self.cause = cause


def require_not_null(df: DataFrame, columns: list[str] | tuple[str, ...], table: str) -> DataFrame:
    """Make evaluation fail when one of ``columns`` is null, so the write is rejected."""
    checked = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null {c} in a write to {table}"))).otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(checked)


def _count_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _observed_rows(obs: Observation) -> int:
    """Rows counted during a finished write.

    A write that Spark finds to be empty runs no task and has no metrics, which Spark reports as a
    failed assertion; it wrote nothing.  Any other error surfaces.
    """
    try:
        return int(obs.get["rows"])
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return 0


class Warehouse:
    """The seven tables of the star schema under ``root``.

    With ``base``, existing tables keyed by warehouse table name, the warehouse extends them: reads
    return their rows and those under ``root``, and loads write new rows to ``root`` alone.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base or {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- creation -----------------------------------------------------------------
    def create(self) -> Warehouse:
        """Create the seven empty typed tables; tables that exist are left alone."""
        for table, schema in schemas.WAREHOUSE.items():
            empty = self.spark.createDataFrame([], schemas.nullable(schema))
            writer = empty.write.mode("ignore")
            if table == "fact_events":
                writer = writer.partitionBy("event_date")
            writer.parquet(self.path(table))
        return self

    def restore(self, tables: dict[str, DataFrame]) -> Warehouse:
        """Fill an empty warehouse from exported tables, keyed by warehouse table name."""
        self.create()
        for table, df in tables.items():
            self.append(table, df)
        return self

    # -- reads --------------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema; an empty table reads as an empty frame."""
        own = self.added(table)
        return self.base[table].select(*own.columns).union(own) if table in self.base else own

    def added(self, table: str) -> DataFrame:
        """The rows of a table that are stored under this root."""
        return self.spark.read.schema(schemas.nullable(schemas.WAREHOUSE[table])).parquet(self.path(table))

    def facts_of(self, days: DataFrame) -> DataFrame:
        """The facts of the ``days`` listed (column event_date, may be null); other partitions are not read."""
        # At most one row per calendar day.
        listed = [day for (day,) in days.select("event_date").distinct().collect()]
        wanted = F.col("event_date").isin([day for day in listed if day is not None])
        return self.read("fact_events").where(wanted | F.col("event_date").isNull() if None in listed else wanted)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in schemas.WAREHOUSE}

    def tables_for(self, staged: DataFrame) -> dict[str, DataFrame]:
        """The tables that a load of ``staged`` compares with; of the facts, only the ids that occur in it."""
        ids = staged.select("id")
        index = LoadedIds(self.spark, self.path("loaded_ids")).sync(self.added("fact_events"))
        seen = index.seen(ids)
        if "fact_events" in self.base:
            seen = seen.union(stored_among(self.base["fact_events"], ids))
        return self.tables() | {"fact_events": seen}

    # -- writes -------------------------------------------------------------------
    def append(self, table: str, rows: DataFrame) -> int:
        """Append rows in the table's column order; returns the number of rows written."""
        cols = [f.name for f in schemas.WAREHOUSE[table].fields]
        out = rows.select(*cols)
        key = schemas.REQUIRED_KEYS.get(table)
        if key:
            out = require_not_null(out, [key], table)
        if table == "fact_events":
            return self._write_facts(out, "append")
        out, obs = _count_rows(out, f"append_{table}")
        out.write.mode("append").parquet(self.path(table))
        return _observed_rows(obs)

    def append_facts(self, facts: DataFrame) -> int:
        return self.append("fact_events", facts)

    def _write_facts(self, facts: DataFrame, mode: str, dynamic: bool = False) -> int:
        # Ranges over day and keys: the files of a large day hold different users, so that reads of a user
        # can skip most of them.  The id parts even rows that are equal in all keys.
        laid_out = facts.repartitionByRange(*FACT_SORT, "event_id").sortWithinPartitions(*FACT_SORT)
        # Counted in the stage that writes: a repeated task of an earlier stage can't count twice.
        laid_out, obs = _count_rows(laid_out, "write_facts")
        writer = laid_out.write.mode(mode).partitionBy("event_date")
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path("fact_events"))
        return _observed_rows(obs)

    def overwrite_staging(self, staged: DataFrame) -> int:
        """Replace the staging table with one cleaned batch; returns its row count."""
        out, obs = _count_rows(staged.select(*schemas.STAGING_COLUMNS), "staging")
        out.write.mode("overwrite").parquet(self.path("staging_raw_events"))
        return _observed_rows(obs)

    def replace(self, table: str, rows: DataFrame) -> int:
        """Replace a whole table with ``rows``, which may be derived from the table itself.

        The rows are checkpointed first, so the overwrite never reads the files it replaces.
        """
        cols = [f.name for f in schemas.WAREHOUSE[table].fields]
        out = rows.select(*cols)
        key = schemas.REQUIRED_KEYS.get(table)
        if key:
            out = require_not_null(out, [key], table)
        out = materialize(out, f"replace_{table}")
        n = out.count()
        if table == "fact_events":
            self._write_facts(out, "overwrite")
        else:
            out.write.mode("overwrite").parquet(self.path(table))
        return n

    def rewrite_fact_days(self, rows: DataFrame, days: DataFrame) -> int:
        """Rewrite only the day partitions listed in ``days`` (column event_date) with ``rows``.

        ``rows`` holds the complete new content of those days.  A listed day that
        ends up without rows is emptied.  Other days are not touched.
        """
        cols = list(schemas.FACT_COLUMNS)
        out = materialize(require_not_null(rows.select(*cols), ["event_id"], "fact_events"), "fact_days")
        n = out.count()
        # Days that end up empty are found before any file changes.  The list is
        # partition metadata: at most one row per calendar day.
        listed = days.select("event_date").distinct().alias("d")
        kept = out.select("event_date").distinct().alias("k")
        emptied = listed.join(kept, F.col("d.event_date").eqNullSafe(F.col("k.event_date")), "left_anti").collect()
        self._write_facts(out, "overwrite", dynamic=True)
        empty = self.spark.createDataFrame([], schemas.nullable(schemas.FACT_EVENTS)).drop("event_date")
        for (day,) in emptied:
            folder = NULL_PARTITION if day is None else day.isoformat()
            empty.write.mode("overwrite").parquet(f"{self.path('fact_events')}/event_date={folder}")
        return n

