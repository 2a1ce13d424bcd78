"""Surrogate and calendar keys.

Surrogate keys are a pure function of the natural key text, so any batch, any
executor and any rerun computes the same key without a sequence, a lookup or
shared state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(text: Column) -> Column:
    """The first 16 hex digits of the MD5 of the UTF-8 text, as a signed 64-bit number."""
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("bigint")


def surrogate_key(natural_key: Column | str, hash_fn: Callable[[Column], Column] = md5_key) -> Column:
    """Signed 64-bit key of a natural key; a null natural key has no key.

    The default reads the first 16 hex digits of the MD5 of the UTF-8 text as an
    unsigned number wrapped into the signed range.  Another ``hash_fn`` (such as
    ``F.xxhash64``) may be passed; nulls are guarded, since some hashes map null
    to a constant.
    """
    c = _col(natural_key)
    return F.when(c.isNotNull(), hash_fn(c))


def banner_key(name: Column | str, size: Column | str, hash_fn: Callable[[Column], Column] = md5_key) -> Column:
    """Key of a banner name and size pair, hashed as ``name|size`` with a null size as ''.

    The separator keeps ('ad', '120x50') and ('ad1', '20x50') apart.
    """
    return surrogate_key(F.concat(_col(name), F.lit("|"), F.coalesce(_col(size), F.lit(""))), hash_fn)


def date_key(d: Column | str) -> Column:
    """Integer day key ``YYYYMMDD`` of a date or timestamp."""
    day = F.to_date(_col(d))
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")
