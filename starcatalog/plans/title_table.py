"""The current-title table: the kept titles of the catalog with the change feed merged into them.

It is loaded once from the kept titles. Each merge then replaces the titles that have newer changes;
merging the same feed again, in any order or in parts, leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcatalog.plans import changes as chg
from starcatalog.plans import keyed_store
from starcatalog.plans.catalog import RECORD_COLUMNS


def load(kept: DataFrame, table_dir: str) -> None:
    """Store the kept titles, unless the table is there already."""
    if not keyed_store.exists(kept.sparkSession, table_dir):
        keyed_store.create(kept.select(*RECORD_COLUMNS), table_dir)


def merge_changes(changes: DataFrame, table_dir: str) -> None:
    """Merge a change feed, or any part of it, into the table."""
    moved = keyed_store.newer(chg.winning_changes(changes), table_dir)
    values = [F.col(f"w.{c}").alias(c) for c in chg.VALUE_COLUMNS]
    rows = moved.select("show_id", *values, "w.changed_at", F.col("w.change_id").alias("last_change_id"), (F.col("w.op") == chg.DELETE).alias("deleted"))
    keyed_store.replace(rows, table_dir)


def current_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as it stands, without the deleted titles."""
    return keyed_store.read(spark, table_dir).where("NOT deleted").select(*chg.CURRENT_COLUMNS)
