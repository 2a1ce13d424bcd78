"""Fact rows from a staged batch.

Surrogate keys are hashes of the natural keys, so a fact's user, location,
content and banner keys are computed in place; no join with the growing
dimension tables is needed.  Only the day key is looked up, in the calendar,
which holds at most one row per day and is therefore broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.functions import banner_key, date_key, parse_event_timestamp, surrogate_key, timestamp_malformed
from adstar.operators.joins import hot_keys, lookup
from adstar.operators.selection import least_row
from adstar.schemas import FACT_COLUMNS, STAGING_COLUMNS

# When one id arrives several times in a batch, the copy kept is the least by
# these staging columns, in this order, each ascending with nulls last.
FACT_PREFERENCE = ("issue_date", *(c for c in STAGING_COLUMNS if c not in ("id", "issue_date")))


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Distinct day keys of a calendar, ready to broadcast.

    A calendar holds at most one key per day (366 a year), so this side is
    bounded by the calendar's span, not by the data, and broadcasting it is safe.
    """
    return F.broadcast(calendar.select(F.col("time_sk").alias("_cal_sk")).where(F.col("_cal_sk").isNotNull()).distinct())


def chosen_events(staged: DataFrame, batch_order: list[Column | str] | None = None) -> DataFrame:
    """One staged row per non-null id, chosen by ``FACT_PREFERENCE`` (after the batch, if given)."""
    rows = staged.where(F.col("id").isNotNull())
    order: list[Column | str] = list(FACT_PREFERENCE)
    payload = [c for c in STAGING_COLUMNS if c != "id"]
    if batch_order is not None:
        batch = [F.col(b) if isinstance(b, str) else b for b in batch_order]
        rows = rows.withColumn("_batch", F.struct(*batch) if len(batch) > 1 else batch[0])
        order = ["_batch", *order]
        payload.append("_batch")
    return least_row(rows, ["id"], order, payload)


def exclude_loaded(rows: DataFrame, stored: DataFrame, id_column: str = "id") -> DataFrame:
    """Rows whose id is not any ``event_id`` of ``stored``, whatever its date.

    ``stored`` is the fact history or, to leave the history where it is, only those of its ids that occur
    in the batch (``Warehouse.tables_for``, ``loaded_ids.stored_among``).
    """
    loaded = stored.select(F.col("event_id").alias("_loaded_id"))
    return rows.join(loaded, F.col(id_column) == F.col("_loaded_id"), "left_anti")


def fact_rows(chosen: DataFrame, calendar: DataFrame, on_error: str = "null") -> DataFrame:
    """Fact columns of chosen staged rows.

    ``on_error="null"`` keeps a row with malformed timestamp text (null timestamp
    and day); ``"fail"`` makes evaluation fail on such a row.
    """
    ts = parse_event_timestamp("issue_date")
    if on_error == "fail":
        ts = F.when(timestamp_malformed("issue_date"), F.raise_error(F.concat(
            F.lit("malformed issue_date for event "), F.col("id").cast("string"), F.lit(": "), F.col("issue_date"),
        ))).otherwise(ts)
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'fail'")
    with_day = chosen.withColumn("_ts", ts).withColumn("_day", F.to_date("_ts")).withColumn("_day_sk", date_key("_day"))
    joined = with_day.join(calendar_days(calendar), F.col("_day_sk") == F.col("_cal_sk"), "left")
    extra = ["_batch"] if "_batch" in chosen.columns else []
    return joined.select(
        F.col("id").alias("event_id"),
        F.col("_ts").alias("event_timestamp"),
        F.col("_cal_sk").alias("time_sk"),
        surrogate_key("unity_user_id").alias("user_sk"),
        surrogate_key("url").alias("content_sk"),
        banner_key("banner_name", "banner_size").alias("banner_sk"),
        surrogate_key("ip").alias("location_sk"),
        F.col("event").alias("event_name"),
        "element_id",
        "unit_name",
        "unit_value",
        F.col("_day").alias("event_date"),
        *extra,
    )


def new_facts(
    staged: DataFrame,
    facts: DataFrame,
    calendar: DataFrame,
    batch_order: list[Column | str] | None = None,
    on_error: str = "null",
    dedupe: bool = True,
) -> DataFrame:
    """Fact rows to insert: unseen ids, one row per id, with computed keys.

    ``dedupe=False`` inserts every staged row of an unseen id, repeats included,
    to reproduce tables loaded that way; it is valid for a single batch only.
    """
    if dedupe:
        rows = chosen_events(staged, batch_order)
    elif batch_order is not None:
        raise ValueError("dedupe=False loads one batch at a time")
    else:
        rows = staged.where(F.col("id").isNotNull())
    return fact_rows(exclude_loaded(rows, facts), calendar, on_error)


def malformed_new_facts(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows a load would insert whose issue_date text is malformed: what makes a strict load fail."""
    chosen = exclude_loaded(chosen_events(staged), facts)
    return chosen.where(timestamp_malformed("issue_date")).select(F.col("id").alias("event_id"), "issue_date")


def _one_key_per(dim: DataFrame, natural: list[Column], key: str) -> DataFrame:
    # A dimension that stores a natural key twice must not multiply the looked-up rows.
    names = [f"n{i}" for i in range(len(natural))]
    return dim.select(*[c.alias(n) for c, n in zip(natural, names)], F.col(key)).groupBy(*names).agg(F.min(key).alias(key))


def lookup_dimension_keys(
    staged: DataFrame,
    users: DataFrame,
    locations: DataFrame,
    contents: DataFrame,
    banners: DataFrame,
    calendar: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Attach stored dimension keys to every staged row; a miss or a null key gives null.

    Every row is kept exactly once.  Dimensions are reduced to one key per natural key first.  Rows
    without a natural key, and those of very frequent ones, are dealt over many tasks (``joins.lookup``).
    """
    rows = staged.select(
        *keep, "id", "unity_user_id", "ip", "url", "banner_name",
        F.when(F.col("banner_name").isNotNull(), F.coalesce("banner_size", F.lit(""))).alias("_size"),
        date_key(F.to_date(parse_event_timestamp("issue_date"))).alias("_day_sk"),
    )
    size = F.coalesce(F.col("banner_size"), F.lit(""))
    lookups = {
        "user_sk": (["unity_user_id"], _one_key_per(users, [F.col("user_id")], "user_sk")),
        "location_sk": (["ip"], _one_key_per(locations, [F.col("ip_address")], "location_sk")),
        "content_sk": (["url"], _one_key_per(contents, [F.col("url")], "content_sk")),
        "banner_sk": (["banner_name", "_size"], _one_key_per(banners, [F.col("banner_name"), size], "banner_sk")),
    }
    hot = hot_keys(rows, {key: natural for key, (natural, _) in lookups.items()})
    for key, (natural, dim) in lookups.items():
        rows = lookup(rows, {c: f"n{i}" for i, c in enumerate(natural)}, dim, [key], ["id", "unity_user_id", "ip", "url"], hot[key])
    rows = rows.join(calendar_days(calendar), F.col("_day_sk") == F.col("_cal_sk"), "left")
    return rows.select(*keep, "id", *lookups, F.col("_cal_sk").alias("time_sk"))


def fact_output(df: DataFrame) -> DataFrame:
    """Facts in table column order."""
    return df.select(*FACT_COLUMNS)
