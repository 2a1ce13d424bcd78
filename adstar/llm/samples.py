"""Bounded samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_hashes(rows: DataFrame, hashed: Column, count: int) -> DataFrame:
    """About twice ``count`` rows, those with the least 64-bit hashes; all rows if there are no more.

    The rows left are few enough to sort and to send on.  Of ``rows``, only the columns of ``hashed`` are
    read to count them.
    """
    limit = -(2**63) + 2**64 * 2 * count // max(1, rows.select(hashed.alias("h")).count())
    return rows if limit >= 2**63 else rows.where(hashed < F.lit(limit))
