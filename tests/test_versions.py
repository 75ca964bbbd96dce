"""Catalog versions compared and loaded, and the monthly turnover of genres."""

import os

import pytest
from pyspark.sql import functions as F

from starcatalog import jobs
from starcatalog.plans import catalog as cat
from starcatalog.plans import changes as chg
from starcatalog.plans import title_table, turnover, versions
from starcatalog.plans.changes_sql import GENRE_TURNOVER_SQL, upsert_sql, version_diff_sql
from tests.compare import assert_same_rows, duck_over, rows_of_spark
from tests.conftest import data_dir

RAW = ", ".join(f"`{c}` {'long' if c in ('row_pos', 'release_year') else 'string'}" for c in cat.RAW_COLUMNS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def test_turnover_matches_sql(spark, folder):
    con = duck_over(folder, ["catalog_rows", "catalog_changes"])
    got = jobs.genre_turnover_by_month(spark, folder)
    assert_same_rows(got, con, GENRE_TURNOVER_SQL)
    assert got.count() > 0


def test_turnover_is_counted_in_utc_months(spark):
    # Made-up titles for this test: one is edited at the turn of a month, one comes and goes in a month.
    raw = spark.createDataFrame([(1, "k1", *[None] * 9, "Drama, Drama, Kids", None), (2, None, *[None] * 9, "Kids", None)], RAW)
    feed = [(1, "k1", "UPSERT ", "2025-02-01 00:00:00", "Drama"), (2, "k2", "upsert", "2025-01-31 23:59:00", "Kids, "),
            (3, "k3", "upsert", "2025-01-02 00:00:00", "Drama"), (4, "k3", "delete", "2025-01-03 00:00:00", None),
            (5, "k2", "archive", "2025-03-03 00:00:00", None), (6, "k2", "delete", "2025-04-01 00:00:00", None)]
    changes = spark.createDataFrame(feed, "change_id long, show_id string, op string, at string, listed_in string")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = turnover.genre_turnover(raw, changes.withColumn("changed_at", F.to_timestamp(F.concat("at", F.lit("+00:00")))))
        rows = {(str(r[0]), *r[1:]) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # "Kids, " loses its outer white space before it is split, so its genre is "Kids,".
    assert rows == {("2025-01-01", "Kids,", 0, 1, 0, 1), ("2025-02-01", "Kids", 2, 0, 1, 1), ("2025-04-01", "Kids,", 1, 0, 1, 0)}


def test_version_changes_match_sql(spark, folder):
    old, new = "2025-02-01T00:00:00+00:00", "2025-05-01T00:00:00+00:00"
    con = duck_over(folder, ["catalog_rows", "catalog_changes"])
    before, after = jobs.catalog_snapshot_at(spark, folder, old), jobs.catalog_snapshot_at(spark, folder, new)
    got = versions.version_changes(before, after)
    assert_same_rows(got, con, version_diff_sql(upsert_sql(old), upsert_sql(new)))
    assert versions.version_changes(after, after).isEmpty()
    # Putting the differing titles in their places gives the new version.
    same = before.join(got.select(F.col("show_id").alias("k")), F.expr("show_id <=> k"), "left_anti")
    applied = same.select(cat.RECORD_COLUMNS).unionByName(got.where("op <> 'removed'").select(cat.RECORD_COLUMNS))
    assert rows_of_spark(applied) == rows_of_spark(after.select(cat.RECORD_COLUMNS))


def test_a_new_version_is_loaded_as_changes(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "versioned-titles")
    title_table.load(chg.snapshot_at(jobs.catalog_rows(spark, small_dir), jobs.catalog_changes(spark, small_dir), "2025-05-01").where("show_id IS NOT NULL"), table)
    assert jobs.load_catalog_version(spark, small_dir, table, "2025-08-01").count() > 0
    want = jobs.dedup_keep_first(spark, small_dir).where("show_id IS NOT NULL").select(cat.RECORD_COLUMNS)
    assert rows_of_spark(title_table.current_titles(spark, table).select(cat.RECORD_COLUMNS)) == rows_of_spark(want)
    assert jobs.load_catalog_version(spark, small_dir, table, "2025-08-02").where("show_id IS NOT NULL").isEmpty()
