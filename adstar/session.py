"""Shared scratch space for jobs that must materialize intermediate tables.

Jobs that write (loads, repairs, streams) put their working tables under the
cluster's shared checkpoint folder, which every executor can reach.  The folder
is read from the session.  A local session without one gets a private temporary
folder; on a cluster, executors could not share that, so the job fails instead.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configured on first use when the session has none."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="adstar-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_dir`` named in this run, once nothing reads it any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, a job's shuffle files are deleted when it ends, not when the driver next collects garbage."""
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option, "false")
    spark.conf.set(option, "true")
    try:
        yield
    finally:
        spark.conf.set(option, before)


_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes within this block when the block ends.

    For work that repeats in a running session, such as a stream's batches.  Nothing returned from the
    block may still read those tables.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            delete_scratch(spark, path)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to a new Parquet table in the shared scratch space and read it back.

    This cuts the lineage: later jobs, retried tasks and lost executors read the
    stored rows instead of recomputing them from inputs that may have changed
    (a table a load has since appended to).  It evaluates the plan once, where
    an eager ``checkpoint()`` of an uncached frame evaluates it twice.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    if _temporary:
        _temporary[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
