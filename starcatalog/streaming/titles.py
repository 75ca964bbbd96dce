"""Keep-first deduplication and genre counts over the raw catalog as a stream.

The stream arrives in ``row_pos`` order in batches of any size. Of each batch the first record per
``show_id`` is kept, unless an earlier batch had that key. The keys seen so far are those in the
stored output, one folder per batch. A batch that is repeated after a stop replaces its own folder
and looks at earlier ones only, so nothing is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcatalog.plans import catalog as cat
from starcatalog.streaming.sinks import BATCH_COL, before_batch, write_batch


def new_titles(batch: DataFrame, batch_id: int, titles_dir: str) -> DataFrame:
    """The first record per show_id (exact text, nulls one key) of a batch, without the keys that
    ``titles_dir`` has from earlier batches."""
    first = cat.kept_titles(batch)
    seen = before_batch(batch.sparkSession, titles_dir, batch_id, "show_id string")
    if seen is None:
        return first
    seen = seen.select(F.col("show_id").alias("_seen"))
    return first.join(seen, F.col("show_id").eqNullSafe(F.col("_seen")), "left_anti")


def genre_tokens(first: DataFrame) -> DataFrame:
    """Genre tokens of first records, split as the star schema splits them."""
    std = cat.standardized_titles(cat.filled_titles(first))
    return cat.genre_mentions(std).select("genero")


def start_dedup(raw_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the first records of every batch to a parquet table."""

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_titles(batch, batch_id, out_dir), out_dir, batch_id)

    return _start(raw_stream, add, checkpoint_dir, trigger)


def start_genre_counts(
    raw_stream: DataFrame, out_dir: str, titles_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep running genre counts; each batch adds the genres whose count moved, with their new count.

    ``titles_dir`` takes the keys and genre cells of the titles counted so far.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        titles = new_titles(batch, batch_id, titles_dir).select(cat.ORDER_COL, "show_id", "listed_in")
        write_batch(titles, titles_dir, batch_id)
        stored = batch.sparkSession.read.schema(titles.schema).parquet(f"{titles_dir}/{BATCH_COL}={batch_id}")
        # The other columns take part in cleaning, but not in the genres.
        whole = stored.select(*(F.col(f.name) if f.name in stored.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in batch.schema))
        counts = genre_tokens(whole).groupBy("genero").agg(F.count(F.lit(1)).alias("n"))
        known = before_batch(batch.sparkSession, out_dir, batch_id, "genero string, n long")
        if known is not None:
            known = known.groupBy("genero").agg(F.max("n").alias("_known"))
            counts = counts.join(known, "genero", "left").select("genero", (F.col("n") + F.coalesce("_known", F.lit(0))).alias("n"))
        write_batch(counts, out_dir, batch_id)

    return _start(raw_stream, add, checkpoint_dir, trigger)


def _start(stream: DataFrame, add, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
