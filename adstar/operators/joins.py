"""Lookups in tables with one row per key, safe for rows whose keys are null or very frequent.

A plain left join sends all rows without a key to one task, and all rows of a key to another.  Here
both are dealt over many tasks: rows without a key get a salt that nothing matches, and rows of a
frequent key get one that matches a copy of the key's row.  Only frequent keys are copied, and at most
1 / ``HOT_SHARE`` keys can be frequent, so the copies don't grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1 / 1000
# A key with fewer rows is never worth spreading.
HOT_ROWS = 100_000
SPREAD = 256


def hot_keys(rows: DataFrame, keys: dict[str, list[str]], least: int | None = None) -> dict[str, list[int]]:
    """Hashes of the keys that hold at least ``HOT_SHARE`` of the rows and ``least`` rows, for each name in ``keys``.

    One pass over the key columns with a sketch of fixed size.  The sketch may miss or add a key near the
    limit, which changes how a lookup is dealt out but not its result.
    """
    tracked = round(1 / HOT_SHARE)
    found = rows.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.call_function("approx_top_k", F.when(_present(columns), F.xxhash64(*columns)), F.lit(tracked), F.lit(10 * tracked)).alias(name)
        for name, columns in keys.items()
    ]).first()
    limit = max(HOT_ROWS if least is None else least, found["_rows"] * HOT_SHARE)
    return {name: [i["item"] for i in found[name] if i["item"] is not None and i["count"] >= limit] for name in keys}


def _present(columns: list[str]) -> Column:
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    return present


def lookup(
    rows: DataFrame, on: dict[str, str], table: DataFrame, columns: list[str], spread_by: list[str], hot: list[int] = [],
) -> DataFrame:
    """Every row once, with ``columns`` of the ``table`` row whose keys equal its own; null on a miss or a null key.

    ``on`` maps key columns of ``rows`` to those of ``table``, which holds each key once.  ``hot`` lists
    frequent keys as ``hot_keys`` finds them; their rows are dealt out by ``spread_by``, columns that tell
    rows apart.
    """
    keys, stored = list(on), list(on.values())
    alone = ~_present(keys)
    copied = F.array(F.lit(0))
    if hot:
        alone = alone | F.xxhash64(*keys).isin(hot)
        copied = F.when(F.xxhash64(*stored).isin(hot), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(copied)
    salt = F.when(alone, F.pmod(F.xxhash64(*spread_by), F.lit(SPREAD)).cast("int")).otherwise(0)
    side = table.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(stored)], *columns, F.explode(copied).alias("_copy"))
    same = F.col("_salt") == F.col("_copy")
    for i, key in enumerate(keys):
        same = same & (F.col(key) == F.col(f"_key{i}"))
    return rows.withColumn("_salt", salt).join(side, same, "left").select(*rows.columns, *columns)
