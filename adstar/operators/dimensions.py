"""Insert-only dimension loads.

Each hash-keyed dimension is described by a ``DimensionSpec``: the natural key
in the staged batch, its name in the dimension, the attributes the first batch
fixes, and how a batch row is chosen when one key arrives with several
attribute sets.  ``new_members`` computes the rows to insert: candidates per
key (aggregated before any shuffle of the batch's rows), minus the keys the
dimension already holds (an anti-join, never ``NOT IN``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.functions import banner_key, surrogate_key
from adstar.operators.selection import least_row


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is filled from staged rows."""

    table: str
    key_column: str
    # Natural key: staging column -> dimension column.
    natural: dict[str, str]
    # Attributes fixed by the first batch: staging column -> dimension column.
    attributes: dict[str, str] = field(default_factory=dict)
    # Sizes are compared with null as '' (banner sizes); other keys compare verbatim.
    null_as_empty: tuple[str, ...] = ()
    # Batch-row preference among a key's rows: lowest id (nulls last), then these.
    prefer: tuple[str, ...] = ()

    def key_expr(self) -> Column:
        cols = list(self.natural)
        if self.table == "dim_banner":
            return banner_key(cols[0], cols[1])
        return surrogate_key(cols[0])


USER = DimensionSpec("dim_user", "user_sk", {"unity_user_id": "user_id"})
LOCATION = DimensionSpec(
    "dim_location", "location_sk", {"ip": "ip_address"},
    attributes={"country": "country", "city": "city"},
    prefer=("country", "city"),
)
BANNER = DimensionSpec(
    "dim_banner", "banner_sk", {"banner_name": "banner_name", "banner_size": "banner_size"},
    null_as_empty=("banner_size",),
)
CONTENT = DimensionSpec(
    "dim_content", "content_sk", {"url": "url"},
    attributes={
        "sentiment": "sentiment", "entities": "entities",
        "category_l1": "category_l1", "category_l2": "category_l2", "category_l3": "category_l3",
    },
    prefer=("sentiment", "entities", "category_l1", "category_l2", "category_l3"),
)

DIMENSIONS = (USER, LOCATION, BANNER, CONTENT)


def _match_value(spec: DimensionSpec, staging_col: str, c: Column) -> Column:
    return F.coalesce(c, F.lit("")) if staging_col in spec.null_as_empty else c


def _required_natural(spec: DimensionSpec) -> list[str]:
    # The banner size may be null; the name may not.  Other keys are one column.
    return [c for c in spec.natural if c not in spec.null_as_empty]


def candidates(
    staged: DataFrame, spec: DimensionSpec, batch_order: list[Column | str] | None = None, dedupe: bool = True,
) -> DataFrame:
    """One candidate row per natural key of the batch, with its attributes and first batch.

    With ``batch_order`` (for several batches at once), the first batch that
    brings a key fixes it: the key's rows are ordered by batch first, then by
    the lowest id (nulls last) and the spec's preference.  The result carries
    that batch in ``_batch``.

    ``dedupe=False`` keeps every distinct attribute set of a new key instead,
    which stores one key several times; it exists to reproduce tables loaded
    that way, and is valid for a single batch only.
    """
    rows = staged
    for c in _required_natural(spec):
        rows = rows.where(F.col(c).isNotNull())
    natural = list(spec.natural)
    if not dedupe:
        if batch_order is not None:
            raise ValueError("dedupe=False loads one batch at a time")
        return rows.select(*natural, *spec.attributes).distinct()
    batch = [] if batch_order is None else [F.col(b) if isinstance(b, str) else b for b in batch_order]
    if batch:
        rows = rows.withColumn("_batch", F.struct(*batch) if len(batch) > 1 else batch[0])
    if not spec.attributes:
        if not batch:
            return rows.select(*natural).distinct()
        return rows.groupBy(*natural).agg(F.min("_batch").alias("_batch"))
    order = (["_batch"] if batch else []) + ["id", *spec.prefer]
    payload = list(spec.attributes) + (["_batch"] if batch else [])
    return least_row(rows, natural, order, payload)


def new_members(
    staged: DataFrame,
    existing: DataFrame,
    spec: DimensionSpec,
    batch_order: list[Column | str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Dimension rows to insert: batch keys the dimension does not hold yet.

    Output columns are the dimension's, plus ``_batch`` when ``batch_order`` is given.
    """
    cand = candidates(staged, spec, batch_order, dedupe).alias("c")
    dim = existing.alias("d")
    cond = None
    for s_col, d_col in spec.natural.items():
        term = _match_value(spec, s_col, F.col(f"c.{s_col}")) == _match_value(spec, s_col, F.col(f"d.{d_col}"))
        cond = term if cond is None else cond & term
    fresh = cand.join(dim, cond, "left_anti")
    out = [spec.key_expr().alias(spec.key_column)]
    out += [F.col(s).alias(d) for s, d in spec.natural.items()]
    out += [F.col(s).alias(d) for s, d in spec.attributes.items()]
    if batch_order is not None:
        out.append(F.col("_batch"))
    return fresh.select(*out)
