"""Deterministic choice of one row per key.

``least_row`` keeps, per key, the row that is least under an ordering with
nulls last.  It runs as a hash aggregate over a struct, which Spark combines
partially before the shuffle: a key holding a third of all rows still moves
one partial row per task, never its whole group.  It never depends on row
order or partition count, unlike ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nulls_last_key(order: list[Column | str]) -> list[Column]:
    """Sort fields for ascending order with nulls last: (is null, value) per column."""
    fields = []
    for i, c in enumerate(order):
        col = _col(c)
        fields += [col.isNull().alias(f"_o{i}n"), col.alias(f"_o{i}v")]
    return fields


def least_row(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    payload: list[str],
) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row least by ``order`` (ascending, nulls last).

    When ``order`` does not decide between two rows, the payload does, so the
    choice is always deterministic.
    """
    # A payload column that is also a sort column is packed once, as the sort field.
    packed_as = {c: f"_o{i}v" for i, c in enumerate(order) if isinstance(c, str)}
    rest = [p for p in payload if p not in packed_as]
    packed_as |= {p: f"_p_{p}" for p in rest}
    packed = F.struct(*nulls_last_key(order), *[F.col(p).alias(packed_as[p]) for p in rest])
    chosen = df.groupBy(*keys).agg(F.min(packed).alias("_least"))
    return chosen.select(*keys, *[F.col(f"_least.{packed_as[p]}").alias(p) for p in payload])
