"""The event ids that a fact table holds, bucketed by id, so that batches are checked without moving the history.

Every incremental load asks which of its events are stored already.  A plain join would shuffle and sort
all stored ids for each batch.  Here they are dealt into buckets once, when their files are new.  A batch
is then dealt into the same buckets, and the stored ids only stream past it.

The index is derived from the fact files and keeps a list of those it covers.  It can be deleted at any
time.  A load that stops between facts and index leaves the new files unlisted, and the next one adds them.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.session import checkpoint_root

BUCKETS = 32


class LoadedIds:
    """Bucketed ids of one fact table, kept under ``path``.

    Choose ``buckets`` so that a bucket of the largest batch fits in a task's memory.  Another number
    starts a new index.  One writer at a time, as for the facts themselves.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.path = f"{path.rstrip('/')}/buckets-{buckets}"
        self.table = "loaded_ids_" + hashlib.md5(self.path.encode()).hexdigest()
        self._declare()

    def _declare(self) -> None:
        # Bucketing is only known to tables of the catalog.  The files stay where they are.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (event_id BIGINT) USING parquet "
            f"CLUSTERED BY (event_id) INTO {self.buckets} BUCKETS LOCATION '{self.path}/ids'"
        )

    def _covered(self) -> DataFrame:
        self.spark.createDataFrame([], "file string").write.mode("ignore").parquet(f"{self.path}/files")
        return self.spark.read.schema("file string").parquet(f"{self.path}/files")

    def sync(self, facts: DataFrame) -> LoadedIds:
        """Bring the index up to date with the files of ``facts``, a fact table as read from storage.

        Only new files are read.  If covered files are gone, because facts were rewritten, all ids are
        indexed anew.  File names are compared here, of which there are few next to the facts.
        """
        files, covered = set(facts.inputFiles()), {r[0] for r in self._covered().collect()}
        new, rewritten = sorted(files - covered), bool(covered - files)
        if not new and not rewritten:
            return self
        ids = facts.select("event_id")
        if covered and not rewritten:
            ids = self.spark.read.schema("event_id bigint").parquet(*[unquote(f) for f in new])
        mode = "overwrite" if rewritten else "append"
        dealt = ids.where("event_id is not null").repartition(self.buckets, "event_id")
        dealt.write.mode(mode).format("parquet").option("path", f"{self.path}/ids").bucketBy(self.buckets, "event_id").saveAsTable(self.table)
        listed = self.spark.createDataFrame([(f,) for f in (sorted(files) if rewritten else new)], "file string")
        listed.coalesce(1).write.mode(mode).parquet(f"{self.path}/files")
        return self

    def read(self) -> DataFrame:
        """All indexed ids; an id that is stored more than once may be repeated."""
        return self.spark.table(self.table)

    def seen(self, ids: DataFrame) -> DataFrame:
        """The stored ids (``event_id``) among ``ids``, a frame of one column.

        Tasks keep their share of ``ids`` in memory and read the stored ids past it.
        """
        # Without the explicit number, Spark would rather shuffle the history than read few buckets.
        batch = ids.toDF("_id").where("_id is not null").distinct().repartition(self.buckets, "_id")
        return self.read().join(batch.hint("shuffle_hash"), F.col("event_id") == F.col("_id"), "left_semi")


def stored_among(facts: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of ``ids`` (one column) that a fact table kept elsewhere holds, as ``event_id``.

    The table is indexed in the checkpoint folder on first use; later batches of the session share the index.
    """
    spark = facts.sparkSession
    name = hashlib.md5("\n".join(sorted(facts.inputFiles())).encode()).hexdigest()
    return LoadedIds(spark, f"{checkpoint_root(spark)}/loaded_ids-{spark.sparkContext.applicationId}/{name}").sync(facts).seen(ids)
