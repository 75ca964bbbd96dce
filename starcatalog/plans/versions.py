"""Differences between two full versions of the catalog, and loading them as changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcatalog.operators.dimensional import ranked
from starcatalog.plans import changes as chg
from starcatalog.plans.catalog import RECORD_COLUMNS

ADDED, REMOVED, EDITED = "added", "removed", "edited"


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(show_id, op, changed_columns, record columns) of each title that differs.

    Both versions have one row per ``show_id``; a null key matches a null key. Values are compared as
    stored. ``op`` is ``added``, ``removed`` or ``edited``; an edited title names the columns that
    differ, in table order. The record is that of the new version, all null for a removed title.
    """
    def side(version: DataFrame, name: str) -> DataFrame:
        return version.select(F.col("show_id").alias(f"{name}_id"), F.struct(*chg.VALUE_COLUMNS).alias(name))

    pairs = side(old, "old").join(side(new, "new"), F.expr("old_id <=> new_id"), "full_outer")
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in chg.VALUE_COLUMNS]
    op = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).when(~F.col("old").eqNullSafe(F.col("new")), EDITED)
    names = F.when(F.col("op") == EDITED, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    found = pairs.withColumn("op", op).where("op IS NOT NULL")
    return found.select(F.coalesce("new_id", "old_id").alias("show_id"), "op", names.alias("changed_columns"), *(f"new.{c}" for c in chg.VALUE_COLUMNS))


def as_changes(differences: DataFrame, at: str | dt.datetime) -> DataFrame:
    """The differences as a change feed made at ``at``, numbered from 1 by ``show_id``.

    A feed names its titles by key, so a title without a key is left out.
    """
    moment: Column = F.lit(chg.moment(at)).cast("timestamp")
    feed = ranked(differences.where("show_id IS NOT NULL"), ["show_id"], "change_id")
    op = F.when(F.col("op") == REMOVED, chg.DELETE).otherwise(chg.UPSERT)
    return feed.select("change_id", "show_id", op.alias("op"), moment.alias("changed_at"), moment.alias("arrived_at"), *RECORD_COLUMNS[1:])
