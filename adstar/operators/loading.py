"""Loading staged batches into the star schema.

``plan_load`` computes what a load inserts into each of the five targets.  With
``batch_order`` it loads many batches at once with the same outcome as loading
them one after another in that order: the first batch that brings a natural key
fixes its dimension row, and the first batch that brings an event id fixes its
fact.  This turns a replay of thousands of fetches into a handful of Spark
jobs instead of thousands of small ones.

``write_load`` applies a plan in the order user, location, banner, content,
fact, stopping at the first failing target.  A plan over one batch is appended
directly: a retried task re-reads the same input files, since the job's own new
files are committed only when it ends.  A plan over many batches is first
written to the checkpoint folder, so its per-batch counts match the rows
appended exactly.  Every step anti-joins against what is stored, so rerunning
after a failure, or replaying a batch, inserts nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.operators.dimensions import BANNER, CONTENT, LOCATION, USER, new_members
from adstar.operators.facts import new_facts
from adstar.session import materialize
from adstar.sources.warehouse import LoadError, Warehouse

TARGETS = ("dim_user", "dim_location", "dim_banner", "dim_content", "fact_events")


@dataclass
class LoadPlan:
    """Rows each target gains; each frame carries ``_batch`` when planned over many batches."""

    dim_user: DataFrame
    dim_location: DataFrame
    dim_banner: DataFrame
    dim_content: DataFrame
    fact_events: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in TARGETS}


def plan_load(
    staged: DataFrame,
    tables: dict[str, DataFrame],
    batch_order: list[Column | str] | None = None,
    on_error: str = "null",
    dedupe: bool = True,
) -> LoadPlan:
    """What loading ``staged`` on top of ``tables`` inserts into each target.

    ``dedupe=False`` reproduces loads that insert a key once per attribute set
    and an event once per staged copy (one batch at a time).
    """
    return LoadPlan(
        dim_user=new_members(staged, tables["dim_user"], USER, batch_order, dedupe),
        dim_location=new_members(staged, tables["dim_location"], LOCATION, batch_order, dedupe),
        dim_banner=new_members(staged, tables["dim_banner"], BANNER, batch_order, dedupe),
        dim_content=new_members(staged, tables["dim_content"], CONTENT, batch_order, dedupe),
        fact_events=new_facts(staged, tables["fact_events"], tables["dim_time"], batch_order, on_error, dedupe),
    )


@dataclass
class LoadResult:
    """Rows inserted per target; for plans over many batches, also per batch and the rows written."""

    inserted: dict[str, int]
    per_batch: dict[str, DataFrame]
    written: dict[str, DataFrame]


def write_load(warehouse: Warehouse, plan: LoadPlan) -> LoadResult:
    """Apply a plan in target order; raise ``LoadError`` naming the first failing target.

    Dimensions are written before facts so that a failure never leaves a fact
    whose key has no dimension row.
    """
    inserted: dict[str, int] = {}
    per_batch: dict[str, DataFrame] = {}
    written: dict[str, DataFrame] = {}
    for target, rows in plan.frames().items():
        try:
            if "_batch" in rows.columns:
                frozen = materialize(rows, f"load_{target}")
                written[target] = frozen
                per_batch[target] = frozen.groupBy("_batch").agg(F.count(F.lit(1)).alias("rows"))
                inserted[target] = warehouse.append(target, frozen)
            else:
                inserted[target] = warehouse.append(target, rows)
        except LoadError:
            raise
        except Exception as exc:  # the stage is what callers need to resume
            raise LoadError(target, exc) from exc
    return LoadResult(inserted, per_batch, written)


def latest_batch(staged: DataFrame, batch_column: str) -> DataFrame:
    """Rows of the greatest batch value present: what per-batch staging overwrites leave behind."""
    last = staged.agg(F.max(batch_column).alias("_last"))
    return staged.join(F.broadcast(last), F.col(batch_column) == F.col("_last"), "left_semi")
