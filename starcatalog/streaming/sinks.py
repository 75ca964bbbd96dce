"""Tables that a stream adds to, with one folder per micro-batch.

A batch replayed after a failure replaces its own folder, so its rows are stored once. Running
counts only grow per key, so the current value of a key is the maximum over its stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcatalog.streaming.sources import is_directory

BATCH_COL = "_batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one batch, in the place of what an earlier attempt left of it."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def before_batch(spark: SparkSession, path: str, batch_id: int, columns: str) -> DataFrame | None:
    """The given columns of all earlier batches, or None before the first one is stored."""
    if batch_id == 0 or not is_directory(spark, path):
        return None
    return spark.read.schema(f"{columns}, {BATCH_COL} long").parquet(path).where(F.col(BATCH_COL) < batch_id)


def current_values(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The newest value per key: the maximum of every other column over the stored rows,
    reduced map-side before the shuffle."""
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    values = [c for c in df.columns if c not in keys and c != BATCH_COL]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])
