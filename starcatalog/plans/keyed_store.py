"""A stored table with one row per title, in which changed titles are replaced.

Titles lie in buckets by a hash of their key. A change rewrites the buckets that hold changed titles
and leaves the others alone. Each row knows the change it comes from, and a deleted title keeps its
row. So an older change that arrives late, or the same change again, finds a newer or equal one and
does nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcatalog.workspace import stored

BUCKET = "bucket"
N_BUCKETS = 64
# What each row has besides its own columns: the change it comes from, and whether that deleted it.
CHANGE_COLUMNS = ["changed_at", "last_change_id", "deleted"]


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written completely at this path."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("show_id"), F.lit(N_BUCKETS)).cast("int")


def _write(rows: DataFrame, path: str, replaced: str) -> None:
    """Write rows with their bucket, replacing the whole table (``static``) or their buckets."""
    # Rebalancing gives a bucket as many files as its size asks for.
    writer = rows.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", replaced)
    writer.option("compression", "zstd").partitionBy(BUCKET).parquet(path)


def create(titles: DataFrame, path: str) -> None:
    """Store titles that no change has touched yet."""
    untouched = {"changed_at": F.lit(None).cast("timestamp"), "last_change_id": F.lit(None).cast("long"), "deleted": F.lit(False)}
    _write(titles.withColumns(untouched | {BUCKET: _bucket()}), path, "static")


def read(spark: SparkSession, path: str) -> DataFrame:
    """All rows, those of deleted titles included."""
    return spark.read.parquet(path)


def newer(winners: DataFrame, path: str) -> DataFrame:
    """The winning changes (show_id, w) that are newer than what the table has of their titles."""
    known = read(winners.sparkSession, path).select("show_id", F.struct("changed_at", F.col("last_change_id").alias("change_id")).alias("_known"))
    change = F.struct("w.changed_at", "w.change_id")
    moved = winners.join(known, "show_id", "left").where(F.col("_known.change_id").isNull() | (change > F.col("_known")))
    return stored(moved.drop("_known"), "newer-changes")


def replace(rows: DataFrame, path: str) -> None:
    """Put each row in the place of the one with its ``show_id``, or add it.

    ``rows`` has the table's columns but the bucket, and one row per key. The new buckets are complete
    before the first old one goes.
    """
    rows = stored(rows.withColumn(BUCKET, _bucket()), "changed-titles")
    touched = [row[0] for row in rows.select(BUCKET).distinct().collect()]  # N_BUCKETS at most
    if touched:
        there = read(rows.sparkSession, path).where(F.col(BUCKET).isin(touched))
        others = there.join(rows.select("show_id"), "show_id", "left_anti")
        _write(stored(others.unionByName(rows), "changed-buckets"), path, "dynamic")
