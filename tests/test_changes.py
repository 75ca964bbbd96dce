"""Change feed jobs against their reference SQL, plus the laws of the upsert."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starcatalog import jobs
from starcatalog.plans import catalog as cat
from starcatalog.plans import changes as chg
from starcatalog.plans import history, title_table
from starcatalog.plans.changes_sql import CHANGE_FEED_AUDIT_SQL, upsert_sql
from tests.compare import assert_same_rows, duck_over, rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def test_audit_matches_sql(spark, folder):
    con = duck_over(folder, ["catalog_rows", "catalog_changes"])
    assert_same_rows(jobs.change_feed_audit(spark, folder), con, CHANGE_FEED_AUDIT_SQL)


def test_upsert_matches_sql(spark, folder):
    con = duck_over(folder, ["catalog_rows", "catalog_changes"])
    assert_same_rows(jobs.catalog_change_upsert(spark, folder), con, upsert_sql())


@pytest.mark.parametrize("at", ["2024-06-01T00:00:00+00:00", "2025-03-15T12:30:00+00:00", "2026-01-01T00:00:00+00:00"])
def test_snapshot_matches_sql(spark, folder, at):
    con = duck_over(folder, ["catalog_rows", "catalog_changes"])
    assert_same_rows(jobs.catalog_snapshot_at(spark, folder, at), con, upsert_sql(at))


def test_upsert_is_idempotent_and_order_free(spark, small_dir):
    raw = jobs.catalog_rows(spark, small_dir)
    changes = jobs.catalog_changes(spark, small_dir)
    once = chg.upsert_changes(raw, changes)
    again = chg.apply_winners(once, chg.winning_changes(changes)).drop("last_change_id")
    assert rows_of_spark(again) == rows_of_spark(once.drop("last_change_id"))
    shuffled = changes.unionByName(changes).orderBy(F.rand(7)).repartition(5)
    assert rows_of_spark(chg.upsert_changes(raw, shuffled)) == rows_of_spark(once)


def test_tie_on_change_time_goes_to_larger_id(spark):
    # Made-up records for this test.
    raw = spark.createDataFrame(
        [(1, "k1", "Movie", "Old", None, None, None, None, 2000, None, None, None, None)],
        "row_pos long, show_id string, type string, title string, director string, cast string, country string, "
        "date_added string, release_year long, rating string, duration string, listed_in string, description string",
    )
    cols = ("change_id long, show_id string, op string, changed_at timestamp, arrived_at timestamp, type string, title string, "
            "director string, cast string, country string, date_added string, release_year long, rating string, "
            "duration string, listed_in string, description string")
    import datetime as dt

    t = dt.datetime(2025, 2, 1, 10, 0)
    later = dt.datetime(2025, 2, 5)
    changes = spark.createDataFrame(
        [
            (5, "k1", " UPSERT ", t, later, "Movie", "Five", None, None, None, None, 2001, None, None, None, None),
            (9, "k1", "Delete", t, t, None, None, None, None, None, None, None, None, None, None, None),
            (7, "k2", "upsert", t, t, "TV Show", "New", None, None, None, None, 2002, None, None, None, None),
            (8, "k3", "delete", t, t, None, None, None, None, None, None, None, None, None, None, None),
        ],
        cols,
    )
    out = {r["show_id"]: r for r in chg.upsert_changes(raw, changes).collect()}
    assert set(out) == {"k2"}
    assert out["k2"]["last_change_id"] == 7 and out["k2"]["title"] == "New"
    audit = {r["op"]: r for r in chg.change_feed_audit(changes).collect()}
    assert audit["upsert"]["late"] == 1 and audit["delete"]["late"] == 0


def files_of(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_merge_into_table_twice_and_in_parts(spark, small_dir, tmp_path):
    raw, changes = jobs.catalog_rows(spark, small_dir), jobs.catalog_changes(spark, small_dir)
    want = rows_of_spark(chg.upsert_changes(raw, changes))
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    assert rows_of_spark(jobs.catalog_change_upsert(spark, small_dir, whole)) == want
    files = files_of(whole)
    assert rows_of_spark(jobs.catalog_change_upsert(spark, small_dir, whole)) == want
    assert files_of(whole) == files  # the same feed again changes nothing
    # Newer changes first, older ones after: the order of merges does not matter.
    title_table.load(cat.kept_titles(raw), parts)
    title_table.merge_changes(changes.where("changed_at >= TIMESTAMP '2025-04-01 00:00:00'"), parts)
    title_table.merge_changes(changes.where("changed_at < TIMESTAMP '2025-04-01 00:00:00'"), parts)
    assert rows_of_spark(title_table.current_titles(spark, parts)) == want


def test_merge_rewrites_only_the_buckets_of_changed_titles(spark, small_dir, tmp_path):
    table = str(tmp_path / "table")
    jobs.catalog_change_upsert(spark, small_dir, table)
    before = files_of(table)
    newest = jobs.catalog_changes(spark, small_dir).limit(1).withColumns({"changed_at": F.lit("2026-01-01").cast("timestamp"), "op": F.lit("delete")})
    title_table.merge_changes(newest, table)
    gone = before.keys() - files_of(table).keys()
    assert len({path.parent for path in gone}) == 1


@pytest.mark.parametrize("together", [2, 100_000])
def test_history_holds_every_snapshot(spark, folder, together):
    raw, changes = jobs.catalog_rows(spark, folder), jobs.catalog_changes(spark, folder)
    versions = history.title_history(raw, changes.unionByName(changes.limit(50)), together).cache()
    assert versions.where("valid_from >= valid_to").isEmpty()
    moments = ["2024-12-31", "2025-02-01 10:30:00", "2025-06-15", "2026-01-01", versions.agg(F.max("valid_from")).first()[0].isoformat(" ")]
    for at in moments:
        valid = versions.where(F.expr(f"coalesce(valid_from <= TIMESTAMP '{at}', true) AND coalesce(valid_to > TIMESTAMP '{at}', true)"))
        got = valid.withColumnRenamed("change_id", "last_change_id").select(*chg.CURRENT_COLUMNS)
        assert rows_of_spark(got) == rows_of_spark(chg.snapshot_at(raw, changes, at)), at
