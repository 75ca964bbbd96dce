"""Streams fed in chunks with a stop and restart after each chunk end equal the batch jobs."""

import os
import uuid

from pyspark.sql import functions as F

from starcatalog import jobs
from starcatalog.operators.reports import mention_counts
from starcatalog.plans import catalog as cat
from starcatalog.streaming import titles
from starcatalog.streaming.sinks import BATCH_COL, write_batch
from tests.compare import rows_of_spark

CHUNKS = 3


def land_in_chunks(df, order_col, landing, name, chunk):
    """Write the rows with the ``chunk``-th third of ``order_col`` values as a new part file
    of the folder table ``<landing>/<name>.parquet``."""
    lo, hi = df.agg(F.min(order_col).cast("long"), F.max(order_col).cast("long")).first()
    width = (hi - lo) // CHUNKS + 1
    part = df.where(F.floor((F.col(order_col).cast("long") - lo) / width) == chunk)
    part.coalesce(1).write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))


def run_chunked(spark, scratch_dir, small_dir, name, order_col, job, extra=()):
    landing = os.path.join(scratch_dir, f"landing-{uuid.uuid4().hex}")
    out = os.path.join(scratch_dir, f"out-{uuid.uuid4().hex}")
    for table in extra:
        spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).write.parquet(os.path.join(landing, f"{table}.parquet"))
    src = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
    result = None
    for chunk in range(CHUNKS):
        land_in_chunks(src, order_col, landing, name, chunk)
        result = job(spark, landing, out)
    return result


def test_stream_dedup_resumes(spark, small_dir, scratch_dir):
    got = run_chunked(spark, scratch_dir, small_dir, "catalog_rows", "row_pos", jobs.stream_dedup_titles)
    assert rows_of_spark(got) == rows_of_spark(jobs.dedup_keep_first(spark, small_dir))


def test_repeated_batch_is_stored_once(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, f"out-{uuid.uuid4().hex}")
    raw = jobs.catalog_rows(spark, small_dir)
    half = raw.agg(F.percentile("row_pos", F.lit(0.5))).first()[0]
    for batch_id, rows in [(0, raw.where(F.col("row_pos") < half)), *[(1, raw.where(F.col("row_pos") >= half))] * 2]:
        new = titles.new_titles(rows, batch_id, out)
        assert "Python" not in new._jdf.queryExecution().executedPlan().toString()
        write_batch(new, out, batch_id)
    assert rows_of_spark(spark.read.parquet(out).drop(BATCH_COL)) == rows_of_spark(jobs.dedup_keep_first(spark, small_dir))


def test_stream_genre_counts_resume(spark, small_dir, scratch_dir):
    got = run_chunked(spark, scratch_dir, small_dir, "catalog_rows", "row_pos", jobs.stream_genre_counts)
    star = cat.build_star_schema(jobs.catalog_rows(spark, small_dir))
    assert rows_of_spark(got) == rows_of_spark(mention_counts(star.genre_mentions, "genero"))


def test_change_stream_resumes_in_arrival_order(spark, small_dir, scratch_dir):
    got = run_chunked(
        spark, scratch_dir, small_dir, "catalog_changes", "arrived_at", jobs.catalog_change_stream, extra=("catalog_rows",)
    )
    assert rows_of_spark(got) == rows_of_spark(jobs.catalog_change_upsert(spark, small_dir))


def test_export_ingest_resumes(spark, small_dir, scratch_dir, odd_dir):
    got = run_chunked(spark, scratch_dir, odd_dir, "catalog_exports", "exported_at", jobs.export_file_stream_ingest)
    assert rows_of_spark(got) == rows_of_spark(jobs.csv_scan(spark, odd_dir))
