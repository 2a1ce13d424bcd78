"""Load events that were sent again as corrections of the stored facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.operators.dimensions import BANNER, CONTENT, LOCATION, USER, new_members
from adstar.operators.facts import chosen_events, fact_rows
from adstar.schemas import FACT_COLUMNS
from adstar.session import materialize
from adstar.sources.warehouse import Warehouse


def corrected_facts(staged: DataFrame, latest_first: list[Column | str], stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts that differ from what is stored, with ``action`` and the days of the rows they replace.

    The first copy of an event by ``latest_first`` counts.  It is ``inserted`` if its id is new and
    ``updated`` unless exactly one equal row is stored.
    """
    values = [c for c in FACT_COLUMNS if c != "event_id"]
    facts = fact_rows(chosen_events(staged, latest_first), calendar).select(*FACT_COLUMNS)
    facts = materialize(facts, "latest_facts")
    known = stored.join(facts.select("event_id"), "event_id", "left_semi").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*values)).alias("old"), F.collect_set(F.struct("event_date")).alias("old_days"),
    )
    same = (F.col("copies") == 1) & F.struct(*values).eqNullSafe(F.col("old"))
    action = F.when(F.col("copies").isNull(), "inserted").when(~same, "updated")
    return facts.join(known, "event_id", "left").withColumn("action", action).where("action is not null").drop("copies", "old")


def load_corrections(warehouse: Warehouse, staged: DataFrame, latest_first: list[Column | str]) -> DataFrame:
    """Store the latest copy of each staged event in place of what is stored; the facts written, with ``action``.

    New dimension members go in first; stored ones keep their attributes.  Only the days that lose a row
    are rewritten.  Facts of other days are appended before that, so that a stop never leaves an event
    without a row, and repeating the load completes it.
    """
    if "fact_events" in warehouse.base:
        raise ValueError("facts kept outside the warehouse can't be corrected")
    for spec in (USER, LOCATION, BANNER, CONTENT):
        warehouse.append(spec.table, new_members(staged, warehouse.read(spec.table), spec))
    changed = materialize(corrected_facts(staged, latest_first, warehouse.read("fact_events"), warehouse.read("dim_time")), "corrections")
    # At most one row per calendar day.
    days = materialize(changed.select(F.explode("old_days").alias("day")).select("day.event_date").distinct(), "corrected_days")
    own_day = F.broadcast(days.withColumnRenamed("event_date", "_day")), F.col("event_date").eqNullSafe(F.col("_day"))
    kept = warehouse.facts_of(days).join(changed.select("event_id"), "event_id", "left_anti")
    warehouse.append_facts(changed.join(*own_day, "left_anti"))
    if not days.isEmpty():
        warehouse.rewrite_fact_days(kept.select(*FACT_COLUMNS).union(changed.join(*own_day, "left_semi").select(*FACT_COLUMNS)), days)
    return changed.select("event_id", "action", *[c for c in FACT_COLUMNS if c != "event_id"])
