"""Stored intermediate results."""

from pathlib import Path

from pyspark.sql import functions as F

from starcatalog import workspace


def test_stored_leaves_no_shuffle_files(spark):
    def files():
        # Spark's own folder for blocks of this session.
        folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {path for folder in folders for path in Path(folder).rglob("shuffle_*.data")}

    before, setting = files(), spark.conf.get(workspace.CLEANUP_SETTING)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    table = workspace.stored(counts, "counts")
    assert not files() - before
    assert {tuple(r) for r in table.collect()} == {(k, 100) for k in range(10)}
    assert spark.conf.get(workspace.CLEANUP_SETTING) == setting
