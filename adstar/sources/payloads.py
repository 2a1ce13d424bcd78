"""JSON payloads of event objects: parsing, quarantine and file scans.

A payload is one JSON array of flat event objects.  The 14 known fields are read
as text with a fixed schema (a JSON number arrives as written); unknown
fields are ignored.  A payload that is not a JSON array of objects (empty, cut
off, a bare object, an array of scalars) yields no rows and is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adstar.schemas import RAW_EVENT, RAW_FIELDS

PAYLOAD = T.ArrayType(RAW_EVENT)


# A number outside of strings, after everything since the last one that holds no number.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def is_json_array(body: Column | str) -> Column:
    """True when the whole text is one JSON array; text after it, as in ``[..] junk``, counts against it."""
    b = F.col(body) if isinstance(body, str) else body
    # Readers stop at the end of the first value.  Wrapped, the text is one element, or it isn't valid.
    one = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    valid = F.json_object_keys(F.concat(F.lit('{"a":'), b, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_array_length(b).isNotNull() & one & valid, F.lit(False))


def parse_payload(body: Column | str) -> Column:
    """The array of event structs in a payload, or null when it is not a JSON array of objects.

    A number keeps its text as written: numbers are put in quotes before parsing.
    """
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(F.regexp_replace(b, _NUMBER, '$1"$2"'), PAYLOAD, {"allowSingleQuotes": "false"})
    all_objects = ~F.exists(parsed, lambda e: e.isNull())
    return F.when(is_json_array(b) & parsed.isNotNull() & all_objects, parsed)


def explode_payloads(files: DataFrame, body: str = "body", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One row per event object of every valid payload: the ``keep`` columns plus the 14 text fields.

    ``'[]'`` and invalid payloads give no rows.  The explode runs per row, so a
    large payload never has to meet other payloads in one task.
    """
    parsed = files.select(*keep, F.explode(parse_payload(body)).alias("_event"))
    return parsed.select(*keep, *[F.col("_event")[f].alias(f) for f in RAW_FIELDS])


def quarantined_payloads(files: DataFrame, body: str = "body", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """The files whose body is not a JSON array of objects, with a reason."""
    b = F.col(body)
    reason = (
        F.when(b.isNull() | (F.btrim(b) == ""), F.lit("empty"))
        .when(~is_json_array(b), F.lit("not_a_json_array"))
        .otherwise(F.lit("not_an_array_of_objects"))
    )
    return files.where(parse_payload(b).isNull()).select(*keep, reason.alias("reason"))


def read_payload_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read payload files, one row per file: ``file_path`` and ``body`` (the whole text).

    Each file is one payload, so parallelism comes from the number of files.
    """
    return (
        spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
        .load(paths)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))
    )


def json_feed_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Events of payload files as rows of the 14 raw text fields, plus the file they came from.

    Reading fails on a file that is not a JSON array of objects, and names it.
    """
    files = read_payload_files(spark, paths)
    checked = F.coalesce(parse_payload("body"), F.raise_error(F.concat(F.lit("not a JSON array of objects: "), "file_path")).cast(PAYLOAD))
    events = files.select("file_path", F.explode(checked).alias("_event"))
    return events.select("file_path", *[F.col("_event")[f].alias(f) for f in RAW_FIELDS])
