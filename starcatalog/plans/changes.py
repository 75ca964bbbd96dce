"""The change feed of the title catalog: audit, upsert into the current titles, snapshots.

A change carries the full new record (upsert) or none (delete). Per title, the change with
the latest ``changed_at`` wins, ties going to the larger ``change_id``; arrival order never
matters. Re-delivered copies of a change repeat its ``change_id`` with identical values.

The winner per title is one aggregate: the maximum of a struct led by (changed_at,
change_id). It is associative and idempotent, so copies of a change, the order of
arrival, the size of batches and repeated application all leave the result unchanged, and
Spark reduces it map-side before the shuffle, so a title with a large share of all changes
never sends its rows whole to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcatalog.functions.text import strip_ws
from starcatalog.plans.catalog import RECORD_COLUMNS, kept_titles

UPSERT = "upsert"
DELETE = "delete"
OTHER = "other"

# The eleven record columns an upsert sets (everything but the key).
VALUE_COLUMNS = [c for c in RECORD_COLUMNS if c != "show_id"]
CURRENT_COLUMNS = [*RECORD_COLUMNS, "last_change_id"]

# Columns of the change feed.
CHANGE_SCHEMA = (
    "change_id long, show_id string, op string, changed_at timestamp, arrived_at timestamp, "
    "type string, title string, director string, cast string, country string, date_added string, "
    "release_year long, rating string, duration string, listed_in string, description string"
)

# Width of the arrival-time buckets that split one title's changes for the late-arrival scan.
ARRIVAL_BUCKET_MICROS = 86_400_000_000


def normalized_op(op: str | Column = "op") -> Column:
    """``upsert`` or ``delete`` after trimming and lower-casing; anything else is ``other``."""
    o = F.lower(strip_ws(F.col(op) if isinstance(op, str) else op))
    return F.when(o.isin(UPSERT, DELETE), o).otherwise(F.lit(OTHER))


def version(changed_at: str = "changed_at", change_id: str = "change_id") -> Column:
    """Order of changes of one title: later change time first, then the larger id."""
    return F.struct(F.col(changed_at).alias("changed_at"), F.col(change_id).alias("change_id"))


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per show_id the newest upsert or delete: show_id and a struct ``w`` with changed_at,
    change_id, op and the eleven record columns."""
    ops = changes.withColumn("_op", normalized_op("op")).where(F.col("_op").isin(UPSERT, DELETE))
    w = F.max(
        F.struct(
            F.col("changed_at"), F.col("change_id"), F.col("_op").alias("op"), *[F.col(c) for c in VALUE_COLUMNS]
        )
    ).alias("w")
    return ops.groupBy("show_id").agg(w)


def apply_winners(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Current titles: base records replaced by winning upserts, removed by winning deletes,
    new titles inserted. One full outer join on show_id; each side has one row per key."""
    joined = base.select(*RECORD_COLUMNS).join(winners.select("show_id", "w"), "show_id", "full_outer")
    has_change = F.col("w").isNotNull()
    values = [F.when(has_change, F.col("w")[c]).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS]
    last = F.when(has_change, F.col("w")["change_id"]).cast("long").alias("last_change_id")
    kept = joined.where(~has_change | (F.col("w")["op"] == F.lit(UPSERT)))
    return kept.select("show_id", *values, last).select(*CURRENT_COLUMNS)


def upsert_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """The deduplicated catalog with the whole change feed applied."""
    return apply_winners(kept_titles(raw), winning_changes(changes))


def snapshot_at(raw: DataFrame, changes: DataFrame, at: str | dt.datetime | Column) -> DataFrame:
    """The current titles as they stood at ``at``: only changes made at or before it count,
    whatever their arrival time."""
    t = at if isinstance(at, Column) else F.lit(moment(at))
    return upsert_changes(raw, changes.where(F.col("changed_at") <= t))


def moment(at: str | dt.datetime) -> dt.datetime:
    if isinstance(at, dt.datetime):
        return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(at).replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id: its key, time, normalized op, first arrival and copies."""
    return changes.groupBy("change_id").agg(
        F.min("show_id").alias("show_id"),
        F.min("changed_at").alias("changed_at"),
        F.min(normalized_op("op")).alias("op"),
        F.min("arrived_at").alias("arrival"),
        F.count(F.lit(1)).alias("copies"),
    )


def with_late_flag(distinct: DataFrame) -> DataFrame:
    """Flag changes that arrived strictly after a newer change of the same title.

    A prefix maximum of versions over arrival time, in two levels so that one title's
    changes never form one window partition: the newest version per (title, arrival day)
    is an aggregate; a window over a title's days (at most one row per day) gives the
    newest version of all earlier days; a window over (title, day) gives the newest
    version that arrived earlier the same day.
    """
    micros = F.unix_micros("arrival")
    df = distinct.withColumns({"_t": micros, "_day": F.floor(micros / F.lit(ARRIVAL_BUCKET_MICROS)), "_v": version()})
    per_day = df.groupBy("show_id", "_day").agg(F.max("_v").alias("_day_max"))
    earlier_days = per_day.select(
        "show_id", "_day",
        F.max("_day_max").over(
            Window.partitionBy("show_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_before_day"),
    )
    same_day = df.withColumn(
        "_before_in_day",
        F.max("_v").over(Window.partitionBy("show_id", "_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)),
    )
    out = same_day.join(earlier_days, ["show_id", "_day"])
    newest_before = F.greatest(F.col("_before_day"), F.col("_before_in_day"))
    return out.withColumn("late", F.coalesce(newest_before > F.col("_v"), F.lit(False))).drop(
        "_t", "_day", "_v", "_before_day", "_before_in_day"
    )


def change_feed_audit(changes: DataFrame) -> DataFrame:
    """Per normalized op: deliveries, distinct changes, re-delivered changes, late changes."""
    deliveries = changes.groupBy(normalized_op("op").alias("op")).agg(F.count(F.lit(1)).alias("deliveries"))
    per_change = with_late_flag(distinct_changes(changes)).groupBy("op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
        F.count_if("late").alias("late"),
    )
    return deliveries.join(per_change, "op").select(
        "op", *[F.col(c).cast("long").alias(c) for c in ("deliveries", "changes", "redelivered", "late")]
    )
