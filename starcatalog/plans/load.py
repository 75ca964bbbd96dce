"""Loading the star schema: a full refresh from CSV exports to CSV folders, and managed
database tables for BI tools."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcatalog.plans import catalog as cat
from starcatalog.sources import exports as exp
from starcatalog.sources.csv_tables import read_csv_table, write_csv_table
from starcatalog.workspace import shared_dir

QUARANTINE_FOLDER = "_quarantine"
FACT_PARTITION = "ano_adicao"
INCOMING = "__incoming_"
ASIDE = "__replaced_"
PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"


def _counts(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def refresh_from_exports(exports: DataFrame, out_dir: str, as_of: str | dt.date | Column | None = None) -> cat.StarSchema:
    """Parse every export file, build the nine tables and write each as a headed CSV folder
    under ``out_dir``, with the quarantined records beside them.

    The split records and the cleaned titles are checkpointed, so the files are parsed once. All
    folders are written to a place of their own first and then take their places together, so a run
    that stops while it works leaves the old set whole. What they replace is kept (``put_in_place``).
    """
    out, run = out_dir.rstrip("/"), uuid.uuid4().hex[:12]
    incoming = f"{out}/_incoming_{run}"
    shared_dir(exports.sparkSession)
    records = exp.export_records(exports).checkpoint()
    write_csv_table(exp.unbound_records(records), f"{incoming}/{QUARANTINE_FOLDER}")
    rows = exp.as_catalog_rows(exports, exp.scan_records(records))
    star = cat.StarSchema(cat.clean_titles(rows, as_of).checkpoint())
    for name, table in star.tables().items():
        write_csv_table(table, f"{incoming}/{name}")
    put_in_place(exports.sparkSession, incoming, out, [QUARANTINE_FOLDER, *star.tables()], f"_replaced_{run}")
    return star


def put_in_place(spark: SparkSession, incoming: str, out: str, names: list[str], replaced: str) -> None:
    """Move the named folders of ``incoming`` to ``out``, and those they replace to ``out/replaced``.

    Replaced folders are kept for whoever owns ``out`` to remove. Only renames happen here, a moment's
    work on a file system; an object store copies the files.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        if not files.rename(path(source), path(target)):
            raise OSError(f"could not move {source} to {target}")

    there = [name for name in names if files.exists(path(f"{out}/{name}"))]
    if there:
        files.mkdirs(path(f"{out}/{replaced}"))
    for name in names:
        if name in there:
            move(f"{out}/{name}", f"{out}/{replaced}/{name}")
        move(f"{incoming}/{name}", f"{out}/{name}")
    files.delete(path(incoming), False)  # this run's own folder, empty by now


def full_refresh(spark: SparkSession, exports: DataFrame, out_dir: str, as_of=None) -> DataFrame:
    """``refresh_from_exports``, returning (table_name, n_rows) counted from the written folders."""
    star = refresh_from_exports(exports, out_dir, as_of)
    return _counts([(n, read_csv_table(spark, f"{out_dir.rstrip('/')}/{n}", t.schema)) for n, t in star.tables().items()])


def load_tables(spark: SparkSession, star: cat.StarSchema, database: str) -> DataFrame:
    """Store the nine tables as managed tables of ``database``; the fact is partitioned by
    year added (null years in a partition of their own).

    Each table is written complete under a name of its own and then takes the place of the old one
    in one step, so a reader finds the old or the new version at any time. A run that stops leaves
    the old version in place. Returns (table_name, n_rows) read back from the stored tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    run = uuid.uuid4().hex[:12]
    done = []
    for name, table in star.tables().items():
        write_incoming(spark, table, database, name, run)
        for statement in swap_statements(spark, database, name, run):
            spark.sql(statement)
        done.append((name, spark.table(f"{database}.{name}")))
    return _counts(done)


def write_incoming(spark: SparkSession, table: DataFrame, database: str, name: str, run: str) -> None:
    """Write the new version of a table beside the old one."""
    writer = table.write.mode("error").format("parquet")
    if name == "fato_titulos":
        writer = writer.partitionBy(FACT_PARTITION)
    # Partitions are read from the folders, not from the catalog, so they move with the table.
    before = spark.conf.get(PARTITIONS_IN_CATALOG)
    spark.conf.set(PARTITIONS_IN_CATALOG, "false")
    try:
        writer.saveAsTable(f"`{database}`.`{name}{INCOMING}{run}`")
    finally:
        spark.conf.set(PARTITIONS_IN_CATALOG, before)


def swap_statements(spark: SparkSession, database: str, name: str, run: str) -> list[str]:
    """SQL that puts the table that ``run`` wrote in the place of ``name``.

    The first statement makes the switch for readers. The others give the old files to the run's
    own table and drop it.
    """
    target, incoming = f"`{database}`.`{name}`", f"`{database}`.`{name}{INCOMING}{run}`"
    if not spark.catalog.tableExists(f"{database}.{name}"):
        _move_unknown_folder(spark, database, name, run)
        return [f"ALTER TABLE {incoming} RENAME TO {target}"]
    old, new = _location(spark, target), _location(spark, incoming)
    return [f"ALTER TABLE {target} SET LOCATION '{new}'", f"ALTER TABLE {incoming} SET LOCATION '{old}'", f"DROP TABLE {incoming}"]


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _place(spark: SparkSession, database: str) -> str:
    return spark.sql(f"DESCRIBE DATABASE `{database}`").where("info_name = 'Location'").first()["info_value"]


def _move_unknown_folder(spark: SparkSession, database: str, name: str, run: str) -> None:
    """Move a folder aside that has the table's place but that the catalog doesn't know.

    A catalog that lives only as long as its session leaves such folders behind. They are kept.
    """
    place = _place(spark, database)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(place).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(f"{place}/{name}")):
        files.rename(path(f"{place}/{name}"), path(f"{place}/{name}{ASIDE}{run}"))
