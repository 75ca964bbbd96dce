"""The history of every title: one row per version, with the time in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcatalog.plans import changes as chg
from starcatalog.plans.catalog import kept_titles
from starcatalog.workspace import stored

# Changes of one title that are put in order together. A title with more is cut by time.
CHANGES_TOGETHER = 100_000


def title_history(raw: DataFrame, changes: DataFrame, together: int = CHANGES_TOGETHER) -> DataFrame:
    """(show_id, valid_from, valid_to, change_id, record columns) of every version of every title.

    A kept title of the catalog is a version without a start. Each change ends the version before
    it, and an upsert starts one. Versions that end when they start are left out; the latest version
    has no end.
    """
    ops = changes.withColumn("op", chg.normalized_op("op")).where(F.col("op").isin(chg.UPSERT, chg.DELETE))
    times = stored(ops.select("show_id", "changed_at").distinct(), "change-times")
    until = _with_next_time(times, together)

    # Of the changes made at one moment the last one counts; the others end when they start.
    values = [F.col(c) for c in chg.VALUE_COLUMNS]
    last = ops.groupBy("show_id", "changed_at").agg(F.max(F.struct("change_id", "op", *values)).alias("w"))
    versions = last.where(F.col("w.op") == chg.UPSERT).join(until, ["show_id", "changed_at"])
    changed = versions.select("show_id", F.col("changed_at").alias("valid_from"), "valid_to", "w.change_id", *(f"w.{c}" for c in chg.VALUE_COLUMNS))

    ends = times.groupBy("show_id").agg(F.min("changed_at").alias("valid_to"))
    base = kept_titles(raw).join(ends, "show_id", "left")
    never = {"valid_from": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("long")}
    return base.withColumns(never).select(*changed.columns).unionByName(changed)


def _with_next_time(times: DataFrame, together: int) -> DataFrame:
    """Distinct (show_id, changed_at) with ``valid_to``, the title's next changed_at.

    A title's changes are cut into stretches of time, so many that each has about ``together`` of
    them. Within a stretch a window finds the next time, and the last one of a stretch is followed
    by the first of the next stretch that has any.
    """
    spans = times.groupBy("show_id").agg(F.min("changed_at").alias("_first"), F.max("changed_at").alias("_last"), F.count(F.lit(1)).alias("_n"))
    busy = stored(spans.where(F.col("_n") > together), "busy-titles")
    micros = F.unix_micros("changed_at") - F.unix_micros("_first")
    width = F.unix_micros("_last") - F.unix_micros("_first") + 1
    part = F.floor(micros / width * F.ceil(F.col("_n") / together))
    parted = times.join(busy, "show_id", "left").select("show_id", "changed_at", F.coalesce(part, F.lit(0)).alias("_part"))
    inside = parted.withColumn("_next", F.lead("changed_at").over(Window.partitionBy("show_id", "_part").orderBy("changed_at")))
    firsts = parted.groupBy("show_id", "_part").agg(F.min("changed_at").alias("_start"))
    after = firsts.select("show_id", "_part", F.lead("_start").over(Window.partitionBy("show_id").orderBy("_part")).alias("_after"))
    return inside.join(after, ["show_id", "_part"]).select("show_id", "changed_at", F.coalesce("_next", "_after").alias("valid_to"))
