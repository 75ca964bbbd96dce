"""How many titles each genre gains and loses per month, from the catalog and its change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcatalog.operators.cleaning import strip_columns
from starcatalog.plans import changes as chg
from starcatalog.plans.catalog import genre_tokens, kept_titles

DAY_MICROS = 86_400_000_000


def utc_month(moment: str) -> Column:
    """First day of the month in which a moment lies in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(moment) / F.lit(DAY_MICROS)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def genre_turnover(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """(mes, genero, n_start, n_entered, n_left, n_end), a row for each month that moved a genre.

    Of a title's changes in a month only the last one shows at its end. So each title is reduced to
    one row per month before its months are compared, however often it changes. Coming and going
    within a month leaves no trace; a title without genres, or without ``listed_in``, is in none.
    """
    ops = changes.withColumn("_op", chg.normalized_op("op")).where(F.col("_op").isin(chg.UPSERT, chg.DELETE))
    last = F.max(F.struct("changed_at", "change_id", "_op", "listed_in")).alias("w")
    ends = ops.groupBy("show_id", utc_month("changed_at").alias("mes")).agg(last)
    ends = ends.select("show_id", "mes", F.when(F.col("w._op") == chg.UPSERT, F.col("w.listed_in")).alias("listed_in"))
    at_first = _with_genres(kept_titles(raw).select("show_id", F.lit(None).cast("date").alias("mes"), "listed_in"))

    months = at_first.unionByName(_with_genres(ends))
    earlier = F.lag("generos").over(Window.partitionBy("show_id").orderBy(F.asc_nulls_first("mes")))
    months = months.withColumn("_before", F.coalesce(earlier, F.array().cast("array<string>"))).where("mes IS NOT NULL")
    entered = F.transform(F.array_except("generos", "_before"), lambda g: F.struct(g.alias("genero"), F.lit(1).alias("step")))
    left = F.transform(F.array_except("_before", "generos"), lambda g: F.struct(g.alias("genero"), F.lit(-1).alias("step")))
    moves = months.select("mes", F.explode(F.concat(entered, left)).alias("_move")).select("mes", "_move.*")
    moved = moves.groupBy("genero", "mes").agg(F.count_if(F.col("step") > 0).alias("n_entered"), F.count_if(F.col("step") < 0).alias("n_left"))

    sizes = at_first.select(F.explode("generos").alias("genero")).groupBy("genero").agg(F.count(F.lit(1)).alias("_first"))
    gained = F.col("n_entered") - F.col("n_left")
    so_far = F.sum(gained).over(Window.partitionBy("genero").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = moved.join(sizes, "genero", "left").withColumn("n_end", F.coalesce("_first", F.lit(0)) + so_far)
    return counted.select("mes", "genero", (F.col("n_end") - gained).alias("n_start"), "n_entered", "n_left", "n_end")


def _with_genres(titles: DataFrame) -> DataFrame:
    """``listed_in`` as the array ``generos`` of distinct genres, empty where it is null."""
    genres = F.coalesce(F.array_distinct(genre_tokens()), F.array().cast("array<string>"))
    return strip_columns(titles, ["listed_in"]).select("show_id", "mes", genres.alias("generos"))
