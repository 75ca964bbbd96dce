"""The stored star schema, brought up to date with changes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starcatalog import jobs
from starcatalog.plans import catalog as cat
from starcatalog.plans import changes as chg
from starcatalog.plans.star_store import LISTS, StarStore
from tests.compare import rows_of_spark
from tests.conftest import data_dir

AS_OF = "2025-01-01"


def names(store, table):
    """Bridge rows with the names that their keys stand for."""
    dim, key, value, _ = LISTS[table]
    return rows_of_spark(store.table(table).join(store.table(dim), key).select("show_id", value))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_load(spark, tmp_path, folder):
    tables = f"{data_dir()}/{folder}"
    raw, changes = jobs.catalog_rows(spark, tables), jobs.catalog_changes(spark, tables)
    store = StarStore(spark, str(tmp_path))
    store.load(raw, AS_OF)
    before = {tuple(r)[:3] for r in store.members().collect()}
    built = cat.StarSchema(cat.clean_titles(raw, AS_OF).checkpoint())
    for name in cat.TABLE_NAMES:
        assert rows_of_spark(store.table(name)) == rows_of_spark(getattr(built, name)), name

    members = rows_of_spark(jobs.star_schema_incremental_load(spark, tables, str(tmp_path), AS_OF))
    assert before < {m[:3] for m in members}
    for dim in ("dim_tipo", "dim_genero", "dim_pais", "dim_elenco"):
        keys = [m[1] for m in members if m[0] == dim]
        assert sorted(keys) == list(range(1, len(keys) + 1))

    # The same tables as those built anew from the current titles, but for the numbers of the keys.
    current = chg.upsert_changes(raw, changes).withColumn("row_pos", F.monotonically_increasing_id())
    anew = cat.StarSchema(cat.cleaned(current, AS_OF).checkpoint())
    facts = [c for c in cat.FACT_COLUMNS if c != "id_tipo"]
    assert rows_of_spark(store.table("fato_titulos").select(facts)) == rows_of_spark(anew.fato_titulos.select(facts))
    for table, (_, _, value, mentions) in LISTS.items():
        assert names(store, table) == rows_of_spark(mentions(anew.clean).select("show_id", value))
    assert store.table("fato_titulos").join(store.table("dim_tempo"), F.col("data_adicao") == F.col("data"), "left_anti").where("data_adicao IS NOT NULL").isEmpty()

    files = set(Path(tmp_path).rglob("*.parquet"))
    assert rows_of_spark(jobs.star_schema_incremental_load(spark, tables, str(tmp_path), AS_OF)) == members
    assert set(Path(tmp_path).rglob("*.parquet")) == files


def test_new_members_follow_the_order_of_changes(spark, tmp_path):
    # Made-up titles for this test.
    record = "type string, title string, director string, cast string, country string, date_added string, release_year long, rating string, duration string, listed_in string, description string"

    def values(genres):
        return ("Movie", "T", None, None, None, None, 2000, None, None, genres, None)

    raw = spark.createDataFrame([(1, "a", *values("Drama")), (2, "b", *values("Comedy"))], f"row_pos long, show_id string, {record}")
    rows = [(9, "c", "upsert", "2025-01-02", *values("Late, Drama")), (8, "b", "upsert", "2025-01-03", *values("Later")), (7, "a", "delete", "2025-01-01", *[None] * 11), (3, "d", "upsert", "2025-01-02", *values("Early, Second"))]
    changes = spark.createDataFrame(rows, f"change_id long, show_id string, op string, at string, {record}").withColumn("changed_at", F.col("at").cast("timestamp"))
    store = StarStore(spark, str(tmp_path))
    store.load(raw, AS_OF)
    store.apply(changes, AS_OF)
    genres = {r.nome: (r.id, r.n) for r in store.members().where("dimensao = 'dim_genero'").collect()}
    assert genres == {"Drama": (1, 1), "Comedy": (2, 0), "Early": (3, 1), "Second": (4, 1), "Late": (5, 1), "Later": (6, 1)}


def test_members_are_counted_in_one_read_of_the_titles(spark, tmp_path):
    # Made-up titles for this test: one without a type, a key and actors, one that names a genre twice.
    record = "row_pos long, show_id string, type string, title string, director string, cast string, country string, date_added string, release_year long, rating string, duration string, listed_in string, description string"
    rows = [(1, None, None, "T", None, None, "Alvaria", None, 2000, None, None, "Drama", None), (2, "b", "Movie", "T", None, "Bo", None, None, 2000, None, None, "Comedy, Comedy", None)]
    store = StarStore(spark, str(tmp_path))
    store.load(spark.createDataFrame(rows, record), AS_OF)
    members = store.members()
    assert members._jdf.queryExecution().executedPlan().toString().count("FileScan") == 5  # four dimensions and the titles
    assert rows_of_spark(members) == [("dim_elenco", 1, "Bo", 1), ("dim_genero", 1, "Drama", 1), ("dim_genero", 2, "Comedy", 2), ("dim_pais", 1, "Alvaria", 1), ("dim_tipo", 1, "Movie", 1)]
