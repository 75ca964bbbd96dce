"""One CSV file of any size, read in parallel.

Spark reads a large text file in ranges of bytes, each in a task of its own. A range may start inside
a quoted cell, where a line break does not end a record. What a line does to that is a function: it
says whether a quote is open after the line, for either case before it. Composing the functions along
the lines of a range, and then along the ranges, tells for every line whether it starts a record.
Ranges of many lines are divided, so that what a task reads doesn't grow with the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcatalog.sources.exports import BOM, cells_of
from starcatalog.workspace import stored

# Lines that are put in order in one piece, at most.
RANGE_LINES = 1 << 16
# A line that ends outside quotes, if it starts there. A quote opens a cell only at its start.
_CELL = r'(?:"[^"]*+")*+(?!")[^,]*+'
CLOSED_LINE = rf"^{_CELL}(?:,{_CELL})*+\z"


def _after(order: Window) -> dict[str, Column]:
    """Whether a quote is open after each row, for the case that none is open before the first row
    and for the case that one is.

    ``from_closed`` and ``from_open`` tell what each row does. A row that does the same in both cases
    settles the matter; after it, only the rows that turn open into closed and back count.
    """
    turned = F.col("_turns") - F.coalesce(F.col("_settled.turns"), F.lit(0))
    odd = turned % 2 == 1
    return {"after_closed": F.coalesce("_settled.open", F.lit(False)) != odd, "after_open": F.coalesce("_settled.open", F.lit(True)) != odd}


def with_quotes(rows: DataFrame, part: str | None, order: str) -> DataFrame:
    """Add ``after_closed`` and ``after_open`` (see ``_after``), and the same before each row as
    ``before_closed`` and ``before_open``, along each part in the given order."""
    along = (Window.partitionBy(part) if part else Window.partitionBy()).orderBy(order)
    turns = (~F.col("from_closed").eqNullSafe(F.col("from_open")) & F.col("from_closed")).cast("int")
    rows = rows.withColumn("_turns", F.sum(turns).over(along))
    settled = F.when(F.col("from_closed") == F.col("from_open"), F.struct(F.col("from_closed").alias("open"), F.col("_turns").alias("turns")))
    rows = rows.withColumn("_settled", F.last(settled, ignorenulls=True).over(along)).withColumns(_after(along)).drop("_turns", "_settled")
    before = {"before_closed": F.lag("after_closed", 1, False).over(along), "before_open": F.lag("after_open", 1, True).over(along)}
    return rows.withColumns(before)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(record_no, line, text, whole) for each line of the file.

    ``record_no`` counts records from 0, the header. ``line`` orders the lines of a record, and
    ``whole`` is true for a line that is a record by itself.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"))
    part = F.struct("block", F.expr(f"line div {RANGE_LINES}").alias("part"))
    lines = lines.select(part.alias("range"), "line", "text")
    closed, opened = ~F.col("text").rlike(CLOSED_LINE), ~F.concat(F.lit('"'), "text").rlike(CLOSED_LINE)
    quoted = F.col("text").contains('"')
    lines = lines.withColumns({"from_closed": quoted & closed, "from_open": ~quoted | opened})

    along = Window.partitionBy("range").orderBy("line")
    lines = with_quotes(lines, "range", "line")
    starts = {f"n_{case}": F.sum((~F.col(f"before_{case}")).cast("long")).over(along) for case in ("closed", "open")}
    lines = stored(lines.withColumns(starts).drop("from_closed", "from_open"), "csv-lines")

    # One row for each range of the file.
    last = F.max_by(F.struct("after_closed", "after_open", "n_closed", "n_open"), "line").alias("last")
    ranges = lines.groupBy("range").agg(last).select("range", F.col("last.after_closed").alias("from_closed"), F.col("last.after_open").alias("from_open"), "last.n_closed", "last.n_open")
    ranges = with_quotes(ranges, None, "range").withColumn("open", F.col("before_closed"))
    n = F.when(F.col("open"), F.col("n_open")).otherwise(F.col("n_closed"))
    ranges = ranges.withColumn("_n", n).select("range", "open", (F.sum("_n").over(Window.partitionBy().orderBy("range")) - F.col("_n")).alias("earlier"))

    def case(name: str) -> Column:
        return F.when(F.col("open"), F.col(f"{name}_open")).otherwise(F.col(f"{name}_closed"))

    placed = lines.join(stored(ranges, "csv-ranges"), "range")
    return placed.select((F.col("earlier") + case("n") - 1).alias("record_no"), "range", "line", "text", (~case("before") & ~case("after")).alias("whole"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a headed CSV file in the form of ``exports.export_records``, the header at 0.

    However Spark divides the file, the records are the same. Records end in LF or CRLF. Only records
    of several lines are put together in a shuffle. A quote that is never closed runs to the end. A
    lone CR as the very last character counts as a line end.
    """
    lines = numbered_lines(spark, path)
    in_order = F.array_sort(F.collect_list(F.struct("range", "line", "text")))
    joined = lines.where("NOT whole").groupBy("record_no").agg(F.array_join(in_order["text"], "\n").alias("text"))
    records = lines.where("whole").select("record_no", "text").unionByName(joined)
    text = F.regexp_replace("text", r"\r\z", "")
    records = records.select("record_no", F.when(F.col("record_no") == 0, F.regexp_replace(text, "^" + BOM, "")).otherwise(text).alias("raw_text"))
    # Splitting costs the most here, so what reads the records several times finds them split.
    split = stored(records.withColumn("cells", cells_of(F.col("raw_text"))), "csv-records")
    head = split.where("record_no = 0").select("cells").first()
    header = F.array(*map(F.lit, head[0] if head else [])).cast("array<string>")
    return split.select(F.lit(0).cast("long").alias("file_id"), header.alias("header"), "record_no", "raw_text", "cells", F.size("cells").cast("long").alias("n_fields"))
