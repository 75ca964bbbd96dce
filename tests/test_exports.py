"""CSV export parsing against Python's csv module, on the tables and on made-up odd files."""

import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from starcatalog import jobs
from starcatalog.plans.catalog import RECORD_COLUMNS
from starcatalog.sources import exports as exp
from tests.conftest import data_dir

HEADER = ",".join(RECORD_COLUMNS)


def expected(files):
    """Brute force: parse each file with Python's csv module and apply the binding rules."""
    scan, bad, audit = [], [], {}
    for f in files:
        text = f["content"]
        text = text[1:] if text.startswith("\ufeff") else text
        rows = list(csv.reader(io.StringIO(text, newline="")))
        header = rows[0] if rows else []
        ok = all(header.count(c) == 1 for c in RECORD_COLUMNS)
        if not ok:
            bad.append((f["file_id"], 0, "header", len(header)))
        n_good = n_count = n_year = 0
        for i, r in enumerate(rows[1:], 1):
            if len(r) != len(header):
                bad.append((f["file_id"], i, "field_count", len(r)))
                n_count += 1
                continue
            cell = {h: r[header.index(h)] for h in header}
            vals = [None if cell.get(c) in exp.NA_TOKENS else cell.get(c) for c in RECORD_COLUMNS]
            y = cell.get("release_year")
            yi = RECORD_COLUMNS.index("release_year")
            if y is None or y in exp.NA_TOKENS:
                vals[yi] = None
            elif re.fullmatch(r"[+-]?[0-9]+", y):
                vals[yi] = int(y)
            else:
                vals[yi] = None
                bad.append((f["file_id"], i, "release_year", len(r)))
                n_year += 1
            n_good += 1
            scan.append((f["file_id"], i, *vals))
        audit[f["file_id"]] = (len(rows) - 1 if rows else 0, n_good, n_count, n_year, ok)
    return sorted(scan, key=repr), sorted(bad), audit


def check(spark, df):
    files = [r.asDict() for r in df.collect()]
    want_scan, want_bad, want_audit = expected(files)
    got_scan = sorted((tuple(r) for r in exp.scan_exports(df).collect()), key=repr)
    assert got_scan == want_scan
    got_bad = sorted(tuple(r[:4]) for r in exp.quarantine_records(df).collect())
    assert got_bad == want_bad
    got_audit = {
        r["file_id"]: (r["records"], r["well_formed"], r["bad_field_count"], r["bad_year"], r["header_ok"])
        for r in exp.file_audit(df).collect()
    }
    assert got_audit == want_audit


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables_match_python_csv(spark, name):
    path = os.path.join(data_dir(), name, "catalog_exports.parquet")
    check(spark, spark.read.parquet(path))
    assert pq.ParquetFile(path).metadata.num_rows >= 1


def test_odd_files(spark):
    # Made-up export files for this test: BOM, CRLF, quoted line breaks and quotes, empty
    # first field, missing-value tokens, bad years, wrong field counts, reordered and broken
    # headers, no final line break.
    rec = 's9,Movie,"A ""quoted"", title",Dir,"X, Y",Alvaria,"May 1, 2020",2019,PG,90 min,"Dramas, Comedies","line one\nline two"'
    files = [
        (1, "catalog_export_1.csv", "\ufeff" + HEADER + "\r\n" + rec.replace("\n", "\r\n") + "\r\n"),
        (2, "catalog_export_2.csv", HEADER + "\n" + rec + "\n,Movie,T,,,,,2019.0,,,,\n" + "s3,TV Show,T,NA,N/A,NULL,nan,unknown,None,#N/A,<NA>,-nan"),
        (3, "catalog_export_3.csv", HEADER + "\ns4,Movie,T,D,C,P,\"May 1, 2020\",2019,PG,90 min,G,desc,EXTRA\ns5,Movie\n\"s6\",\"Movie\",\"\",\"\",,,,\"+2020\",,,,\" \"\n"),
        (4, "catalog_export_4.csv", "description,show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in\nd,s7,Movie,T,,,,,-5,,,\n"),
        (5, "catalog_export_5.csv", "show_id,type,title,show_id\ns8,Movie,T,s8\n"),
        (6, "catalog_export_6.csv", HEADER),
    ]
    df = spark.createDataFrame(
        [(i, n, dt.datetime(2025, 1, i), c) for i, n, c in files],
        "file_id long, file_name string, exported_at timestamp, content string",
    )
    check(spark, df)
    bad = {(r["file_id"], r["record_no"]): r["raw_text"] for r in exp.quarantine_records(df).collect()}
    assert bad[(3, 1)] == 's4,Movie,T,D,C,P,"May 1, 2020",2019,PG,90 min,G,desc,EXTRA'
    rows = {(r["file_id"], r["record_no"]): r for r in exp.scan_exports(df).collect()}
    assert rows[(1, 1)]["title"] == 'A "quoted", title'
    assert rows[(1, 1)]["description"] == "line one\r\nline two"
    assert rows[(2, 2)]["show_id"] is None and rows[(2, 2)]["release_year"] is None
    assert rows[(3, 3)]["release_year"] == 2020 and rows[(3, 3)]["description"] == " "
    assert rows[(4, 1)]["description"] == "d" and rows[(4, 1)]["release_year"] == -5


def test_quotes_inside_fields_and_years_with_line_breaks(spark):
    # Made-up export files for this test.
    records = [
        's1,Movie,5" disc,D,C,P,"May 1, 2020",2019,PG,90 min,G,"a ""b"" c"',
        's2,Movie,"quoted"tail,D,C,P,x "y" z,2019,PG,90 min,G,d',
        's3,Movie,T,D,C,P,M,"2020\n",PG,90 min,G,d',
        's4,Movie,T,D,C,P,M,2021,PG,90 min,G,"never closed, to\nthe end',
    ]
    df = spark.createDataFrame(
        [(1, "a.csv", dt.datetime(2025, 1, 1), HEADER + "\n" + "\n".join(records)), (2, "b.csv", dt.datetime(2025, 1, 1), "")],
        "file_id long, file_name string, exported_at timestamp, content string",
    )
    check(spark, df)
    rows = {r["show_id"]: r for r in exp.scan_exports(df).collect()}
    assert rows["s1"]["title"] == '5" disc' and rows["s2"]["title"] == "quotedtail"
    assert rows["s3"]["release_year"] is None
    bad = {(r["file_id"], r["record_no"]): (r["reason"], r["raw_text"]) for r in exp.quarantine_records(df).collect()}
    assert bad == {(1, 3): ("release_year", records[2]), (2, 0): ("header", "")}


def test_a_record_does_not_carry_its_file(spark, odd_dir):
    exports = jobs.catalog_exports(spark, odd_dir)
    for table in (exp.scan_exports(exports), exp.quarantine_records(exports)):
        carried = re.search(r"Generate posexplode\(_records#\d+\), \[([^\]]*)\]", table._jdf.queryExecution().executedPlan().toString())
        assert "header" in carried[1] and "_records" not in carried[1]


def test_few_files_are_read_at_once(spark, odd_dir):
    session = jobs.catalog_exports(spark, odd_dir).sparkSession
    assert int(session.conf.get("spark.sql.parquet.columnarReaderBatchSize")) == exp.FILES_AT_ONCE
    assert session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
