"""Deduplication, default filling, text standardization and simple filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcatalog.functions.text import strip_ws, title_case, upper_case
from starcatalog.workspace import stored


def keep_first(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, per value of ``key``, the row with the smallest ``order_col``; columns unchanged.

    Null keys form one group, as in a pandas ``drop_duplicates``. Only surplus rows need to be found,
    and few keys have any. Those keys are stored with their first position, so that their size is
    known: while it is below ``spark.sql.autoBroadcastJoinThreshold`` the rows are filtered where
    they are read, without a shuffle. The aggregate that finds them reads two columns and collapses
    the copies of a hot key before its shuffle.
    """
    firsts = df.groupBy(F.col(key).alias("_key")).agg(F.min(order_col).alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = stored(firsts.where("_n > 1").drop("_n"), "repeated-keys")
    return df.join(repeated, F.col(key).eqNullSafe(F.col("_key")) & (F.col(order_col) > F.col("_first")), "left_anti")


def fill_nulls(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace only real nulls by a default per column; other text is left as it is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def strip_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing Unicode white space from the given text columns."""
    return df.withColumns({c: strip_ws(F.col(c).cast("string")) for c in columns})


def title_case_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, title_case(column))


def upper_case_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, upper_case(column))


def drop_nulls(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())
