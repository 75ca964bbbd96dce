"""Shared scratch space for a job: the folder that ``spark.checkpoint.dir`` names.

Intermediate results that cut a long lineage, stream checkpoints and job outputs without a
given target live there, so that every executor of a cluster can reach them and they
survive the loss of an executor. The setting is read from the session; only a local session
without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# With this setting on, Spark removes a query's shuffle files as soon as the query ends.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set on the SparkContext if it is not yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the whole cluster")
        configured = tempfile.mkdtemp(prefix="starcatalog-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared folder, unique to this run of ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read from there.

    Later steps then neither repeat the work nor depend on the executors that did it, and the
    planner knows the table's size, so that it broadcasts small tables only. The shuffle files of
    the work are removed at once, so the disk holds those of one step and not of all.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)
