"""Multi-valued cells to bridge rows, dense first-seen surrogate keys and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcatalog.functions.text import strip_ws
from starcatalog.workspace import stored

LIST_SEPARATOR = ", "


def explode_tokens(
    df: DataFrame,
    id_cols: Sequence[str],
    column: str,
    out_name: str,
    separator: str = LIST_SEPARATOR,
    drop_token: str | None = None,
) -> DataFrame:
    """One row per token of a separated list cell: ``id_cols``, ``pos`` (0-based) and the token.

    The cell is split on exactly ``separator``; a bare comma does not split. Every token loses
    its leading and trailing Unicode white space; empty tokens and repeats are kept. ``pos``
    counts every token, so dropping ``drop_token`` afterwards leaves gaps. A null cell gives no
    rows. The split and explode are narrow: no shuffle.
    """
    exploded = df.select(
        *id_cols,
        F.posexplode(F.split(F.col(column), _literal_regex(separator))).alias("pos", "_tok"),
    )
    out = exploded.select(*id_cols, F.col("pos").cast("long").alias("pos"), strip_ws("_tok").alias(out_name))
    if drop_token is not None:
        out = out.where(F.col(out_name) != F.lit(drop_token))
    return out


def list_tokens(column: str, separator: str = LIST_SEPARATOR) -> Column:
    """The stripped tokens of a separated list cell as an array; null for a null cell."""
    return F.transform(F.split(F.col(column), _literal_regex(separator)), strip_ws)


def explode_clean_tokens(
    df: DataFrame, id_cols: Sequence[str], column: str, out_name: str, drop_token: str | None = None
) -> DataFrame:
    """Forgiving split: any comma separates; empty tokens, ``drop_token`` and repeats of an
    earlier token in the same cell are dropped; ``pos`` numbers the remaining tokens."""
    tokens = F.transform(F.split(F.col(column), ","), lambda t: strip_ws(t))
    unwanted = [""] if drop_token is None else ["", drop_token]
    keep = F.filter(tokens, lambda t: ~t.isin(unwanted))
    exploded = df.select(*id_cols, F.posexplode(F.array_distinct(keep)).alias("pos", out_name))
    return exploded.select(*id_cols, F.col("pos").cast("long").alias("pos"), out_name)


def first_seen_keys(
    mentions: DataFrame,
    value_col: str,
    key_col: str,
    order_cols: Sequence[str] = ("row_pos", "pos"),
    bucket_width: int = 1 << 18,
) -> DataFrame:
    """Dimension of the distinct values of ``value_col``, keyed 1..n by first appearance.

    First appearance is the smallest ``order_cols`` tuple at which a value occurs. The plan
    never ranks the whole dimension in one task:

    1. one aggregate per value (partial aggregation absorbs frequent values);
    2. values are cut into order-preserving buckets of their first ``order_cols[0]``;
    3. a tiny table of bucket sizes gives each bucket its running offset;
    4. a rank inside each bucket plus the bucket's offset is the global rank.

    The keys equal those of one ordered pass over all rows, however large the dimension.
    """
    lead = order_cols[0]
    first = F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_first")
    firsts = (
        mentions.groupBy(value_col)
        .agg(first)
        .withColumn("_bucket", F.floor(F.col("_first")[lead] / F.lit(bucket_width)))
    )
    sizes = firsts.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    in_bucket = firsts.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("_first"))
    )
    return in_bucket.join(offsets, "_bucket").select(
        (F.col("_offset") + F.col("_rank")).cast("long").alias(key_col), F.col(value_col)
    )


def sorted_keys(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Keys 1..n in ascending order of ``value_col`` for a dimension of distinct values.

    A global ``row_number`` is one task; use it only for dimensions with a natural bound, such
    as calendar dates.
    """
    return df.select(
        F.row_number().over(Window.orderBy(value_col)).cast("long").alias(key_col), *df.columns
    )


def ranked(df: DataFrame, order_cols: Sequence[str], rank_col: str) -> DataFrame:
    """Add the rank 1..n of each row by ``order_cols``, which must tell all rows apart.

    Rows are dealt out in ranges of the order and ranked within their range, and the sizes of the
    ranges before it are added. So no task ranks all rows.
    """
    parted = stored(df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = parted.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    placed = parted.withColumn("_own", own).join(sizes.select("_range", before.alias("_before")), "_range")
    return placed.withColumn(rank_col, (F.col("_before") + F.col("_own")).cast("long")).drop("_range", "_own", "_before")


def lookup_key(
    df: DataFrame, dim: DataFrame, value_col: str, key_col: str, how: str = "inner"
) -> DataFrame:
    """Add ``key_col`` by an equi-join on ``value_col``.

    No broadcast hint: adaptive execution measures the dimension at run time and broadcasts it
    only when it is below ``spark.sql.autoBroadcastJoinThreshold``; a large dimension (actors)
    stays a sort-merge join with skew splitting.
    """
    return df.join(dim.select(value_col, key_col), value_col, how)


def _literal_regex(text: str) -> str:
    """``text`` as a Java regular expression that matches it literally."""
    return "".join("\\" + ch if ch in "\\^$.|?*+()[]{}" else ch for ch in text)
