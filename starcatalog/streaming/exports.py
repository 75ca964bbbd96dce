"""Landing CSV export files ingested as a stream into the raw layer and the quarantine.

Two queries read the same landing stream, each with its own checkpoint: one appends the
well-formed records to the raw table, the other appends quarantined records and bad
headers. Both write through Spark's file sink, whose commit log makes every file's records
appear exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcatalog.sources import exports as exp


def start(files_stream: DataFrame, raw_dir: str, quarantine_dir: str, checkpoint_dir: str,
          trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    trig = trigger or {"availableNow": True}
    ck = checkpoint_dir.rstrip("/")
    raw = (
        exp.scan_exports(files_stream).writeStream.format("parquet")
        .option("checkpointLocation", f"{ck}/raw").trigger(**trig).start(raw_dir)
    )
    bad = (
        exp.quarantine_records(files_stream).writeStream.format("parquet")
        .option("checkpointLocation", f"{ck}/quarantine").trigger(**trig).start(quarantine_dir)
    )
    return raw, bad
