"""Headed CSV tables, the full refresh from export files and the managed table load."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from starcatalog import jobs
from starcatalog.plans import catalog as cat
from starcatalog.plans import load
from starcatalog.sources import exports as exp
from starcatalog.sources.csv_tables import read_csv_table, write_csv_table
from tests.compare import rows_of_spark


def _empty_as_null(df):
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def test_csv_sink_round_trip(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "dim_pais")
    back = jobs.csv_sink(spark, small_dir, target)
    assert rows_of_spark(back) == rows_of_spark(_empty_as_null(jobs.dim_country(spark, small_dir)))
    part = sorted(glob.glob(os.path.join(target, "part-*")))[0]
    with open(part, encoding="utf-8") as fh:
        assert fh.read().startswith("\ufeffid_pais,pais\n")


def test_csv_table_quoting_and_overwrite(spark, scratch_dir):
    target = os.path.join(scratch_dir, "quoting")
    # Made-up values for this test.
    rows = [(1, " lead"), (2, "trail, "), (3, 'q"x'), (4, "line\nbreak"), (5, ""), (6, None), (7, "Alvaria,")]
    df = spark.createDataFrame(rows, "id_pais long, pais string").coalesce(1)
    write_csv_table(spark.createDataFrame([(9, "old")], df.schema), target)
    write_csv_table(df, target)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(target, "part-*"))))
    assert text == '\ufeffid_pais,pais\n1, lead\n2,"trail, "\n3,"q""x"\n4,"line\nbreak"\n5,\n6,\n7,"Alvaria,"\n'
    back = read_csv_table(spark, target, df.schema)
    assert rows_of_spark(back) == rows_of_spark(_empty_as_null(df))


def test_full_refresh_writes_the_nine_tables(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "etl")
    exports = jobs.catalog_exports(spark, small_dir)
    counts = {r["table_name"]: r["n_rows"] for r in jobs.catalog_etl_full_refresh(spark, small_dir, out).collect()}
    assert list(counts) == cat.TABLE_NAMES or set(counts) == set(cat.TABLE_NAMES)
    rows = exp.as_catalog_rows(exports, exp.scan_exports(exports))
    star = cat.build_star_schema(rows, "2025-01-01")
    for name, table in star.tables().items():
        back = read_csv_table(spark, os.path.join(out, name), table.schema)
        assert rows_of_spark(back) == rows_of_spark(_empty_as_null(table)), name
        assert counts[name] == table.count()
    # A rerun replaces the output with one complete set.
    again = {r["table_name"]: r["n_rows"] for r in jobs.catalog_etl_full_refresh(spark, small_dir, out).collect()}
    assert again == counts
    kept = glob.glob(os.path.join(out, "_replaced_*", "*"))
    assert {os.path.basename(folder) for folder in kept} == {*cat.TABLE_NAMES, load.QUARANTINE_FOLDER}
    assert not glob.glob(os.path.join(out, "_incoming_*"))


def test_a_refresh_that_stops_leaves_the_old_set(spark, small_dir, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "stopped-etl")
    exports = jobs.catalog_exports(spark, small_dir)
    load.refresh_from_exports(exports.limit(1), out, "2025-01-01")

    def files():
        return sorted(p for name in cat.TABLE_NAMES for p in glob.glob(os.path.join(out, name, "part-*")))

    def stop_at_actors(table, path):
        if path.endswith("dim_elenco"):
            raise RuntimeError("stopped")
        write_csv_table(table, path)

    before = files()
    monkeypatch.setattr(load, "write_csv_table", stop_at_actors)
    with pytest.raises(RuntimeError, match="stopped"):
        load.refresh_from_exports(exports, out, "2025-01-01")
    assert before and files() == before
    monkeypatch.undo()
    load.refresh_from_exports(exports, out, "2025-01-01")
    assert not set(files()) & set(before)


def test_table_load_counts_and_partitions(spark, small_dir):
    star = cat.build_star_schema(jobs.catalog_rows(spark, small_dir), "2025-01-01")
    for _ in range(2):
        counts = {r["table_name"]: r["n_rows"] for r in load.load_tables(spark, star, "loadtest").collect()}
    assert counts == {name: t.count() for name, t in star.tables().items()}
    fact = spark.table("loadtest.fato_titulos")
    folders = {r[0].split("/")[-2] for r in fact.select("_metadata.file_path").distinct().collect()}
    years = {r[0] for r in star.fato_titulos.select("ano_adicao").distinct().collect()}
    assert folders == {f"ano_adicao={'__HIVE_DEFAULT_PARTITION__' if y is None else y}" for y in years}
    assert rows_of_spark(fact.select(cat.FACT_COLUMNS)) == rows_of_spark(star.fato_titulos)
    assert spark.table("loadtest.fato_titulos").columns[-1] == "ano_adicao"


def test_readers_find_a_full_table_at_every_step(spark, small_dir):
    star = cat.build_star_schema(jobs.catalog_rows(spark, small_dir), "2025-01-01")
    load.load_tables(spark, star, "swapped")
    for name in ("fato_titulos", "dim_tipo"):
        old = star.tables()[name]
        load.write_incoming(spark, old.unionByName(old), "swapped", name, "abc")
        n, seen = old.count(), []
        assert spark.table(f"swapped.{name}").count() == n
        for statement in load.swap_statements(spark, "swapped", name, "abc"):
            spark.sql(statement)
            seen.append(spark.table(f"swapped.{name}").count())
        assert seen == [2 * n] * 3
    assert {t.name for t in spark.catalog.listTables("swapped")} == set(cat.TABLE_NAMES)


def test_load_over_folders_of_another_session(spark, small_dir):
    star = cat.build_star_schema(jobs.catalog_rows(spark, small_dir), "2025-01-01")
    spark.sql("CREATE DATABASE IF NOT EXISTS leftover")
    place = spark.sql("DESCRIBE DATABASE leftover").where("info_name = 'Location'").first()["info_value"]
    # What a session with a catalog of its own leaves in the warehouse.
    spark.range(2).write.parquet(f"{place}/dim_tipo")
    counts = {r["table_name"]: r["n_rows"] for r in load.load_tables(spark, star, "leftover").collect()}
    assert counts["dim_tipo"] == star.dim_tipo.count()


def test_csv_folder_gives_the_rows_of_the_same_texts(spark, small_dir, scratch_dir):
    exports = jobs.catalog_exports(spark, small_dir).collect()
    folder = os.path.join(scratch_dir, "raw-csv")
    os.makedirs(folder)
    for r in exports:
        with open(os.path.join(folder, r["file_name"]), "w", encoding="utf-8", newline="") as file:
            file.write(r["content"])
    got = rows_of_spark(jobs.csv_folder_to_star_schema(spark, folder, os.path.join(scratch_dir, "from-csv"), "2025-01-01"))
    df = jobs.catalog_exports(spark, small_dir)
    star = cat.build_star_schema(exp.as_catalog_rows(df, exp.scan_exports(df)), "2025-01-01")
    assert got == rows_of_spark(cat.denormalized_titles(star).select(*jobs.csv_folder_to_star_schema(spark, folder).columns))
