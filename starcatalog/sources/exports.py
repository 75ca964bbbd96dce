"""Raw CSV export files held as text, one file per row, parsed into catalog records.

A file lands as one row (``file_id``, ``file_name``, ``exported_at``, ``content``). Parsing is
made of built-in expressions only: the file text is cut into records and each record into
fields by regular expressions that honour double-quoted fields (commas, line breaks and
doubled quotes inside quotes). All work on one file happens in the task that reads it, so
files parse in parallel with no shuffle, and the same functions serve a batch read and a
stream of landing files.

The regular expressions use possessive quantifiers only, so a long quoted field (a
multi-kilobyte synopsis) is consumed by one flat character-class loop: no backtracking and
no deep recursion in the Java regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcatalog.operators.dimensional import ranked
from starcatalog.plans.catalog import RECORD_COLUMNS

# Cell texts read as missing, as the pandas CSV reader does by default.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Byte order mark that may precede the header.
BOM = "\ufeff"

# A quote opens a quoted part only at the start of a field; elsewhere it is text. Doubled quotes
# show as two quoted parts side by side. A quote that is never closed runs to the end.
QUOTED_PART = r'(?:"[^"]*+(?:"|\z))++'
# Text up to a comma or a line end (LF or CRLF); a lone CR is kept as text.
PLAIN_PART = r"(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_REGEX = rf"((?:{QUOTED_PART})?+{PLAIN_PART}(?:,(?:{QUOTED_PART})?+{PLAIN_PART})*+)(?:\r?\n|\z)"
# One field of a record that is prefixed with a comma. Every match consumes its comma, so no
# match is empty and an empty first field is not skipped.
FIELD_REGEX = rf",((?:{QUOTED_PART})?+[^,]*+)"
INTEGER_REGEX = r"^[+-]?[0-9]+\z"

# Whole files that a task holds in memory while it reads a table of them.
FILES_AT_ONCE = 16

REASON_FIELD_COUNT = "field_count"
REASON_RELEASE_YEAR = "release_year"
REASON_HEADER = "header"

SCAN_COLUMNS = ["file_id", "record_no", *RECORD_COLUMNS]
QUARANTINE_COLUMNS = ["file_id", "record_no", "reason", "n_fields", "raw_text"]


def reading_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings that reads few rows of a Parquet file at once.

    Spark holds 4,096 rows of each column in memory by default, here as many whole files.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", FILES_AT_ONCE)
    return session


def split_records(text: Column) -> Column:
    """Array of the records of a CSV text, the header first, without their line ends.

    The match list always ends with one empty match at the end of the text (after a final
    line break, or right after the last record), which is dropped: a final line break adds
    no record.
    """
    found = F.regexp_extract_all(text, F.lit(RECORD_REGEX), 1)
    return F.slice(found, 1, F.size(found) - 1)


def split_fields(record: Column) -> Column:
    """Array of the raw field texts of one record, enclosing quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_REGEX), 1)


def cells_of(record: Column) -> Column:
    """Array of the cell texts of one record."""
    return F.transform(split_fields(record), unquote)


def unquote(field: Column) -> Column:
    """Field text without the quotes around its quoted start and with doubled quotes made single."""
    quoted = F.regexp_extract(field, f"^({QUOTED_PART})", 1)
    n_quotes = F.length(quoted) - F.length(F.replace(quoted, F.lit('"'), F.lit("")))
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - F.when(n_quotes % 2 == 0, 2).otherwise(1))
    rest = F.substring(field, F.length(quoted) + 1, F.length(field))
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def is_missing(cell: Column) -> Column:
    return cell.isin(NA_TOKENS)


def cell_value(cell: Column) -> Column:
    return F.when(~is_missing(cell), cell)


def header_is_complete(header: Column) -> Column:
    """True when each of the twelve catalog columns appears exactly once in the header."""
    def named(c: str):
        return lambda h: h == F.lit(c)

    checks = [F.size(F.filter(header, named(c))) == 1 for c in RECORD_COLUMNS]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def export_records(exports: DataFrame) -> DataFrame:
    """One row per record of every file, the header included at ``record_no`` 0.

    Columns: file_id, file_name, exported_at, header (array of unquoted names), record_no,
    raw_text, cells (array of unquoted cell texts), n_fields. A file without any text has a
    header row with empty text and no fields. The texts are split once; what reads the result
    several times can checkpoint it.
    """
    text = F.regexp_replace(F.col("content"), "^" + BOM, "")
    # Cells are split before the records are rows: filters on them can then not split them again.
    split = F.transform(split_records(text), lambda record: F.struct(record.alias("text"), cells_of(record).alias("cells")))
    files = exports.select("file_id", "file_name", "exported_at", split.alias("_records"))
    none = F.array().cast("array<string>")
    # The header is taken before the records are rows: taken after, each row would carry the whole file.
    files = files.withColumn("header", F.coalesce(F.get("_records", F.lit(0))["cells"], none))
    records = files.select("file_id", "file_name", "exported_at", "header", F.posexplode_outer("_records").alias("_pos", "_record"))
    return records.select(
        "file_id", "file_name", "exported_at", "header",
        F.coalesce(F.col("_pos"), F.lit(0)).cast("long").alias("record_no"),
        F.coalesce("_record.text", F.lit("")).alias("raw_text"),
        F.coalesce("_record.cells", none).alias("cells"),
    ).withColumn("n_fields", F.size("cells").cast("long"))


def _cell(name: str) -> Column:
    """The unquoted cell under header ``name`` (its first occurrence), null when absent."""
    return F.get(F.col("cells"), F.array_position(F.col("header"), F.lit(name)) - 1)


def with_bound_columns(records: DataFrame) -> DataFrame:
    """Bind cells to the twelve catalog columns by header name; missing-value tokens become
    null and release_year becomes an integer when it is an optional sign and digits.

    Adds ``_well_formed`` (field count equals the header's) and ``_bad_year``.
    """
    year = _cell("release_year")
    bound = {c: cell_value(_cell(c)) for c in RECORD_COLUMNS if c != "release_year"}
    bound["release_year"] = F.when(~is_missing(year) & year.rlike(INTEGER_REGEX), year.try_cast("long"))
    return records.withColumns(bound).withColumns(
        {
            "_well_formed": F.col("n_fields") == F.size("header"),
            "_bad_year": year.isNotNull() & ~is_missing(year) & ~year.rlike(INTEGER_REGEX),
        }
    )


def scan_exports(exports: DataFrame) -> DataFrame:
    """Well-formed records of every file bound by header name: file_id, record_no and the
    twelve catalog columns."""
    return scan_records(export_records(exports))


def scan_records(records: DataFrame) -> DataFrame:
    """Like ``scan_exports``, from records that are split already."""
    return with_bound_columns(records.where("record_no > 0")).where("_well_formed").select(*SCAN_COLUMNS)


def quarantine_records(exports: DataFrame) -> DataFrame:
    """Records that cannot be bound (field count) or carry a non-integer release year, plus
    one row per file whose header lacks or repeats a catalog column (record_no 0)."""
    return unbound_records(export_records(exports))


def unbound_records(records: DataFrame) -> DataFrame:
    """Like ``quarantine_records``, from records that are split already."""
    head = F.col("record_no") == 0
    reason = (
        F.when(head & ~header_is_complete(F.col("header")), REASON_HEADER)
        .when(~head & ~F.col("_well_formed"), REASON_FIELD_COUNT)
        .when(~head & F.col("_bad_year"), REASON_RELEASE_YEAR)
    )
    return with_bound_columns(records).withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def file_audit(exports: DataFrame) -> DataFrame:
    """Per file: records, well-formed records, records quarantined by reason, header check.

    Records of one file are produced inside one task, so the per-file aggregate is reduced
    to one row per file before its shuffle; a file without records keeps its header row.
    """
    bound = with_bound_columns(export_records(exports)).withColumn("header_ok", header_is_complete(F.col("header")))
    has = F.col("record_no") > 0
    return bound.groupBy("file_id", "file_name", "header_ok").agg(
        F.count_if(has).cast("long").alias("records"),
        F.count_if(has & F.col("_well_formed")).cast("long").alias("well_formed"),
        F.count_if(has & ~F.col("_well_formed")).cast("long").alias("bad_field_count"),
        F.count_if(has & F.col("_well_formed") & F.col("_bad_year")).cast("long").alias("bad_year"),
    ).select("file_id", "file_name", "records", "well_formed", "bad_field_count", "bad_year", "header_ok")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.csv`` files of a folder as a table of whole files, for the functions above.

    Files are identified by a hash of their path; the order in which they are listed does not
    matter.
    """
    files = spark.read.option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
    return files.select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("exported_at"), F.col("value").alias("content"),
    )


def as_catalog_rows(exports: DataFrame, scanned: DataFrame) -> DataFrame:
    """Parsed records in the shape of the raw catalog: a ``row_pos`` that follows
    (file_name, record_no) ascending, then the twelve record columns.

    The position is ``rank of the file`` * 2^32 + record_no. Files are ranked in a table with one
    row per file and without its text; records per file stay far below 2^32.
    """
    ranked_files = ranked(exports.select("file_id", "file_name"), ["file_name", "file_id"], "_file_rank").drop("file_name")
    pos = F.col("_file_rank") * F.lit(1 << 32) + F.col("record_no")
    return scanned.join(ranked_files, "file_id").select(pos.alias("row_pos"), *RECORD_COLUMNS)
