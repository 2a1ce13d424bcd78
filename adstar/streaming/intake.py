"""Take in a landing folder: store the events of every file, then move the file out.

Files that are a JSON array of objects go to ``archive``, all others to ``quarantine``, each under its own
name and unchanged.  File names are never reused, and those starting with ``_`` or ``.`` are not read.

Each micro-batch stores its events, marks itself as stored, and moves its files.  A batch that runs again
after a stop finds the mark and only moves what is left.  Without the mark no file has moved yet, so the
batch is stored again from the start, in place of what it wrote.  Spark's readers pass over empty files,
so these are moved when the stream has ended.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.schemas import RAW_FIELDS
from adstar.session import materialize, temporary_tables
from adstar.sources.payloads import parse_payload
from adstar.streaming.landing import DEFAULT_FILES_PER_TRIGGER, relative_name

FILE = "path string, modificationTime timestamp, length bigint, content binary"
EVENTS = f"file_name string, {', '.join(f'{f} string' for f in RAW_FIELDS)}, batch bigint"
TAKEN = "file_name string, place string, events bigint, batch bigint"
PLACES = ("archive", "quarantine")
LISTING_TASKS = 32


@contextmanager
def _listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark looks up a batch's files in a few tasks; else each file takes a task that reports to the driver."""
    option = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(option)
    spark.conf.set(option, LISTING_TASKS)
    try:
        yield
    finally:
        spark.conf.set(option, before)


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file unless an earlier run has done so; never replaces a file."""
    from_path, to_path = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = from_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(from_path) and fs.exists(to_path):
        return
    if fs.exists(to_path):
        raise FileExistsError(f"{target} exists already; {source} stays where it is")
    fs.mkdirs(to_path.getParent())
    if not fs.rename(from_path, to_path):
        raise OSError(f"could not move {source} to {target}")


def _empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Names, relative to ``folder``, of the empty files in it."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix, found = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/", []
    files = fs.listFiles(root, True) if fs.exists(root) else None
    while files is not None and files.hasNext():
        file = files.next()
        name = file.getPath().toUri().getPath().removeprefix(prefix)
        if file.getLen() == 0 and not any(part[0] in "_." for part in name.split("/")):
            found.append(name)
    return found


def _store_batch(files: DataFrame, landing_dir: str, store_dir: str, batch: int) -> None:
    name = relative_name(F.col("path"), landing_dir).alias("file_name")
    with temporary_tables(files.sparkSession):
        parsed = materialize(files.select(name, parse_payload(F.col("content").cast("string")).alias("parsed")), "landed_files")
        events = parsed.select("file_name", F.explode("parsed").alias("event")).select("file_name", "event.*")
        events.write.mode("overwrite").parquet(f"{store_dir}/events/batch={batch}")
        place = F.when(F.col("parsed").isNull(), "quarantine").otherwise("archive").alias("place")
        taken = parsed.select("file_name", place, F.coalesce(F.size("parsed"), F.lit(0)).cast("bigint").alias("events"))
        taken.withColumn("events", F.greatest("events", F.lit(0))).write.mode("overwrite").parquet(f"{store_dir}/files/batch={batch}")


def take_in(spark: SparkSession, landing_dir: str, store_dir: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> None:
    """Take in the files that lie in ``landing_dir``; tables, moved files and progress live under ``store_dir``.

    Both folders must be on one file system.  Called again with the same folders, it goes on where it stopped.
    """
    landing_dir, store_dir = landing_dir.rstrip("/"), store_dir.rstrip("/")
    # Files that a stopped run has moved already are missing when their batch runs again.
    reader = spark.readStream.format("binaryFile").schema(FILE).option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
    files = reader.option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", "36500d").load(landing_dir)

    def each_batch(rows: DataFrame, batch: int) -> None:
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{store_dir}/stored/{batch}")
        fs = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(mark):
            _store_batch(rows, landing_dir, store_dir, batch)
            fs.mkdirs(mark)
        # At most ``files_per_trigger`` names.  Only this batch's folder is listed, however many came before.
        for file in spark.read.schema("file_name string, place string").parquet(f"{store_dir}/files/batch={batch}").collect():
            _move(spark, f"{landing_dir}/{file.file_name}", f"{store_dir}/{file.place}/{file.file_name}")

    writer = files.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{store_dir}/progress")
    with _listed_in_few_tasks(spark):
        writer.trigger(availableNow=True).start().awaitTermination()
    for name in _empty_files(spark, landing_dir):
        _move(spark, f"{landing_dir}/{name}", f"{store_dir}/quarantine/{name}")


def raw_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored events: the file each came from and its 14 fields as text."""
    return spark.read.schema(EVENTS).parquet(f"{store_dir}/events").drop("batch")


def files_taken(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each file with the place where it lies now, its stored events, and size and SHA-256 of its content there."""
    spark.createDataFrame([], TAKEN).write.mode("ignore").partitionBy("batch").parquet(f"{store_dir}/files")
    events = spark.read.schema(TAKEN).parquet(f"{store_dir}/files").select("file_name", "place", "events")
    found = None
    for place in PLACES:
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{store_dir}/{place}")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{store_dir}/{place}")
        files = files.select(relative_name(F.col("path"), f"{store_dir}/{place}").alias("file_name"), F.lit(place).alias("place"), F.length("content").cast("bigint").alias("bytes"), F.sha2("content", 256).alias("sha256"))
        found = files if found is None else found.union(files)
    empty = spark.createDataFrame([(name,) for name in _empty_files(spark, f"{store_dir}/quarantine")], "file_name string")
    empty = empty.select("file_name", F.lit("quarantine"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.sha2(F.lit(""), 256))
    return found.join(events, ["file_name", "place"]).select("file_name", "place", "events", "bytes", "sha256").union(empty)
