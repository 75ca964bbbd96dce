"""Catalog reports and data-quality audits, each returned as a small DataFrame.

All figures of one report are computed in one aggregate pass where possible, so a report is
one scan with a partial (map-side) aggregate and one tiny final shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, label: str, count_col: str = "n", k: int = 10) -> DataFrame:
    """The ``k`` largest counts, ties broken by label ascending, with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a take-ordered (per-partition top-k, then merge), so the
    counts are never sorted globally.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(label).asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col(label).asc())).cast("long").alias("rank"),
        label,
        F.col(count_col).cast("long").alias(count_col),
    )


def mention_counts(mentions: DataFrame, label: str) -> DataFrame:
    """Rows per label, repeats counted."""
    return mentions.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def distinct_titles(mentions: DataFrame, label: str) -> DataFrame:
    """Distinct non-null ``show_id`` per label; a label without any counts 0."""
    pairs = mentions.select(label, "show_id").distinct()
    return pairs.groupBy(label).agg(F.count("show_id").cast("long").alias("n"))


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name", count_col: str = "n_rows") -> DataFrame:
    """One row per table with its row count; each count is its own aggregate over its table."""
    parts = [t.agg(F.count(F.lit(1)).cast("long").alias(count_col)).select(F.lit(n).alias(name_col), count_col) for n, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls per column in one pass: (column_name, nulls)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "nulls")


def column_profile(df: DataFrame) -> DataFrame:
    """Columns in order with the table's row count: (column_name, position, n_rows)."""
    n = df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    names = F.posexplode(F.array(*[F.lit(c) for c in df.columns]))
    return n.select(names.alias("position", "column_name"), "n_rows").select(
        "column_name", (F.col("position") + 1).cast("long").alias("position"), "n_rows"
    )


def peak(counts: DataFrame, label: str, count_col: str = "n") -> DataFrame:
    """The label with the largest count; the smallest label wins a tie."""
    return counts.orderBy(F.col(count_col).desc(), F.col(label).asc()).limit(1)
