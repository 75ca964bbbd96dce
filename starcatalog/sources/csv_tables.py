"""Headed CSV table folders: the text form in which star-schema tables are handed over.

A table is a folder of CSV part files, each UTF-8 with a byte order mark before the header
line, comma separated, a field quoted only when it holds a comma, a quote or a line break
(quotes doubled), white space kept as it is, no index column. Null and empty text are both
written as an empty field and read back as null.

The byte order mark is written by Spark's own CSV writer: it leads the first column's name,
so every part file's header line starts with it. Reading binds columns by the given schema
and skips each part's header, so the mark never reaches the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Byte order mark written before the header line.
BOM = "\ufeff"

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing what the folder held."""
    first = df.columns[0]
    marked = df.withColumnRenamed(first, BOM + first)
    marked.write.mode("overwrite").options(**_OPTIONS).option("emptyValue", "").option("nullValue", "").csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder written by ``write_csv_table`` with the given schema.

    Quoted fields may span lines, so each part file is read whole (``multiLine``); a table
    is split into as many part files as the writing job had tasks, which keeps the read
    parallel.
    """
    return spark.read.schema(schema).options(**_OPTIONS).option("multiLine", "true").csv(path)
