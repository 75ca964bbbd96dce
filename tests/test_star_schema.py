"""The star schema through its keys, reports that a shortcut once got wrong, and their plans."""

from pyspark.sql import functions as F

from starcatalog import jobs
from starcatalog.operators.dimensional import ranked
from starcatalog.plans import catalog as cat
from starcatalog.plans import catalog_reports as rep
from tests.compare import rows_of_spark

COLUMNS = "row_pos long, show_id string, type string, title string, director string, cast string, country string, date_added string, release_year long, rating string, duration string, listed_in string, description string"


def catalog(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def small_catalog(spark):
    # Made-up titles for this test.
    return catalog(spark, [
        (1, "s1", "movie", "One", None, "Ann, Bo", "Alvaria,", "May 1, 2020", 2019, "pg", "90 min", "Drama, Comedy", None),
        (2, "s2", "TV Show", "Two", "D", None, "Belland, Alvaria, Belland", "bad", 2020, None, "2 Seasons", "Comedy", "x"),
        (3, "s1", "movie", "Again", None, "Cy", "Nowhere", None, 1999, None, None, "Other", None),
        (4, None, None, None, None, "Bo", None, None, None, None, None, None, None),
    ])


def test_names_are_reached_through_keys(spark):
    star = cat.build_star_schema(small_catalog(spark), "2025-01-01")
    rows = {r["show_id"]: r for r in cat.denormalized_titles(star).select(*cat.STAR_COLUMNS).collect()}
    assert rows["s1"]["generos"] == ["Drama", "Comedy"] and rows["s1"]["paises"] == ["Alvaria,"]
    assert rows["s2"]["paises"] == ["Belland", "Alvaria", "Belland"] and rows["s2"]["atores"] == []
    assert rows[None]["atores"] == ["Bo"] and rows[None]["id_tipo"] is None
    for dim, key, bridge in ((star.dim_genero, "id_genero", star.fato_titulo_genero), (star.dim_pais, "id_pais", star.fato_titulo_pais), (star.dim_elenco, "id_ator", star.fato_titulo_elenco)):
        keys = sorted(r[0] for r in dim.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
        assert bridge.join(dim, key, "left_anti").count() == 0
    # A member without its key is missed.
    star.dim_genero = star.dim_genero.where("genero <> 'Drama'")
    assert cat.denormalized_titles(star).where("show_id = 's1'").first()["generos"] == ["Comedy"]


def test_titles_are_not_shuffled_by_type_or_genre(spark):
    star = cat.build_star_schema(small_catalog(spark), "2025-01-01")
    for table in (star.fato_titulos, star.fato_titulo_genero, star.fato_titulo_pais):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert not any(f"hashpartitioning({name}#" in plan for name in ("type", "genero", "pais"))


def test_equal_date_texts_are_parsed_once(spark):
    # Made-up dates for this test: two texts of one day, a day that does not exist, no date at all.
    texts = ["May 1, 2020", "may 01, 2020", "February 30, 2020", None, "May 1, 2020", "April 2, 2019"]
    rows = [(i, str(i), "Movie", "T", None, None, None, text, 2000, None, None, "Drama", None) for i, text in enumerate(texts)]
    dates = cat.dim_date(cat.clean_titles(catalog(spark, rows), "2025-01-01"))
    assert rows_of_spark(dates) == [(1, "2019-04-02", 2019, 4, "April"), (2, "2020-05-01", 2020, 5, "May")]
    for table in (dates, dates.select("data"), dates.groupBy().count()):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        before_grouping = plan[plan.rindex("Aggregate [date_added"):].partition("+- ")[2]
        assert "date_added" in before_grouping and "January" not in before_grouping  # parsing looks for the month names


def test_clean_country_tokens(spark):
    got = [r["pais"] for r in cat.clean_country_mentions(cat.clean_titles(small_catalog(spark))).orderBy("row_pos", "pos").collect()]
    assert got == ["Alvaria", "Belland", "Alvaria"]


def test_value_moved_to_another_column_is_another_version(spark):
    # Made-up rows for this test.
    row = (1, "k", "Movie", "T", "same", None, None, None, 2000, None, None, None, None)
    moved = (2, "k", "Movie", "T", None, "same", None, None, 2000, None, None, None, None)
    assert rep.duplicate_keys_report(catalog(spark, [row, moved, (3, *row[1:])])).first()["n_versions"] == 2


def test_ten_actors_among_many_equally_frequent(spark):
    clean = spark.range(100_000).select(F.col("id").alias("row_pos"), F.col("id").cast("string").alias("show_id"), F.concat(F.lit("Actor "), "id").alias("cast"))
    assert rep.approx_top_actors(cat.StarSchema(clean)).count() == 10


def test_dashboard_cube(spark):
    cube = {tuple(r)[:5]: r["n"] for r in rep.dashboard_cube(cat.clean_titles(small_catalog(spark))).collect()}
    assert cube[("", None, None, None, None)] == 3
    assert cube[("type", "Movie", None, None, None)] == 1
    assert cube[("genero", None, None, "Comedy", None)] == 2
    assert cube[("type+release_year+genero+pais", "Tv Show", 2020, "Comedy", "Belland")] == 1
    assert len({k[0] for k in cube}) == 16


def test_sixteen_filters_on_an_empty_catalog(spark):
    assert rows_of_spark(rep.dashboard_cube(cat.clean_titles(catalog(spark, [])))) == []


def test_duplicates_go_without_a_shuffle_of_the_rows(spark, small_dir):
    kept = cat.kept_titles(jobs.catalog_rows(spark, small_dir))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_ranks_over_many_ranges(spark):
    names = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), "id")
    got = [(r["name"], r["rank"]) for r in ranked(names, ["name", "id"], "rank").collect()]
    assert sorted(got) == [(name, i + 1) for i, name in enumerate(sorted(name for name, _ in got))]
