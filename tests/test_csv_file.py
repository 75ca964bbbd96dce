"""A CSV file read in parallel ranges, against the same text parsed as one piece."""

import random

import pytest

from starcatalog import jobs
from starcatalog.plans.catalog import RECORD_COLUMNS
from starcatalog.sources import csv_file
from starcatalog.sources import exports as exp
from tests.compare import rows_of_spark

COLUMNS = ["record_no", "raw_text", "cells", "n_fields", "header"]


def made_up_csv(seed, quotes=True):
    """Cells with quotes, commas and line breaks at any place, also badly quoted ones."""
    rng = random.Random(seed)
    signs = ['"', '""', ",", "\n", "\r\n", "a", " é", "中"] if quotes else [",", "\n", "\r\n", "b", "c"]

    def cell():
        text = "".join(rng.choices(signs, k=rng.randint(0, 6)))
        return text if rng.random() < 0.2 else '"' + text.replace('"', '""') + '"' if rng.random() < 0.6 else "x"

    lines = [",".join(cell() for _ in range(rng.randint(1, 5))) for _ in range(300)]
    return "﻿" + ",".join(RECORD_COLUMNS) + "\n" + "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)


@pytest.mark.parametrize("seed, size", [(1, 7), (2, 64), (3, 1000), (4, 10**6)])
def test_ranges_do_not_matter(spark, tmp_path, seed, size):
    content = made_up_csv(seed, quotes=seed != 3)
    path = tmp_path / "made-up.csv"
    path.write_bytes(content.encode())
    settings = {"spark.sql.files.maxPartitionBytes": str(max(size, len(content.encode()) // 150)), "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = rows_of_spark(csv_file.read_records(spark, str(path)).select(COLUMNS))
    finally:
        for name in settings:
            spark.conf.unset(name)
    whole = spark.createDataFrame([(0, "f", None, content)], "file_id long, file_name string, exported_at timestamp, content string")
    assert got == rows_of_spark(exp.export_records(whole).select(COLUMNS))


def test_long_ranges_are_divided(spark, tmp_path, monkeypatch):
    content = made_up_csv(5)
    path = tmp_path / "made-up.csv"
    path.write_bytes(content.encode())
    whole = spark.createDataFrame([(0, "f", None, content)], "file_id long, file_name string, exported_at timestamp, content string")
    monkeypatch.setattr(csv_file, "RANGE_LINES", 16)
    assert csv_file.numbered_lines(spark, str(path)).groupBy("range").count().agg({"count": "max"}).first()[0] <= 16
    assert rows_of_spark(csv_file.read_records(spark, str(path)).select(COLUMNS)) == rows_of_spark(exp.export_records(whole).select(COLUMNS))


def test_records_are_split_once(spark, tmp_path):
    path = tmp_path / "made-up.csv"
    path.write_bytes(made_up_csv(6).encode())
    records = csv_file.read_records(spark, str(path))
    for table in (exp.scan_records(records), exp.unbound_records(records)):
        assert exp.FIELD_REGEX not in table._jdf.queryExecution().executedPlan().toString()


def test_load_into_raw_layer(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    good = 's1,Movie,"A ""big""\nfilm, really",,NA,Alvaria,"May 1, 2020",2020,16+,90 min,Drama,x'
    path.write_text(f"{','.join(RECORD_COLUMNS)}\n{good}\ntoo,few\n{good.replace('2020,16', 'soon,16')}\n")
    stored = jobs.csv_file_to_raw_layer(spark, str(path), str(tmp_path / "out"))
    assert [(r.record_no, r.title, r.cast, r.release_year) for r in stored.orderBy("record_no").collect()] == [(1, 'A "big"\nfilm, really', None, 2020), (3, 'A "big"\nfilm, really', None, None)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert {(r.record_no, r.reason) for r in bad.collect()} == {(2, "field_count"), (3, "release_year")}
