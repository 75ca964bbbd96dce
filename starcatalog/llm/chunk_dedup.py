"""Remove passages that documents repeat, found as equal content-defined chunks.

Texts are cut where a rolling hash of the last bytes says so. An insertion therefore changes the
chunks around it only, and a repeated passage has the same chunks wherever it stands. Of equal
chunks the first one stays. A passage begins and ends within chunks that differ, so the bytes around
the outer chunks are compared too. Copies of whole texts are found by a digest of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField
from pyspark.sql.types import _parse_datatype_string as parse_type

from ..workspace import stored
from . import spans
from .rolling import cut_points
from .suffix_dedup import repeated_around
from .texts import flat_bytes, map_texts

MEAN, LEAST, MOST = 32, 16, 256
# Shorter repeated passages stay: set phrases, licence lines and chance matches.
LEAST_RUN = 96


def chunks(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, start, stop, digest, whole) of every chunk of every text, in bytes.

    One more row per text that isn't empty, with ``whole`` true, stands for the text as a whole.
    Its digest never equals that of a chunk.
    """
    kind = parse_type("array<struct<start: int, stop: int, digest: binary, whole: boolean>>")

    def start():
        def run(texts: pa.Array) -> list[pa.Array]:
            data, offsets = flat_bytes(texts)
            cuts = cut_points(data, offsets, MEAN, LEAST, MOST)
            stops = np.append(cuts[1:], len(data))[: len(cuts)]
            raw = data.tobytes()
            digests = [xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(cuts.tolist(), stops.tolist(), strict=True)]
            full = np.flatnonzero(np.diff(offsets))
            begins, ends = offsets[full], offsets[full + 1]
            digests += [xxhash.xxh3_128_digest(raw[a:b], seed=1) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            # A text's own row comes after those of its chunks.
            text = np.concatenate([np.searchsorted(offsets, cuts, side="right") - 1, full])
            order = np.argsort(text, kind="stable")
            base = offsets[text]
            columns = [
                pa.array(np.concatenate([cuts, begins]) - base, pa.int32()), pa.array(np.concatenate([stops, ends]) - base, pa.int32()),
                pa.array(digests, pa.binary()), pa.array(np.arange(len(text)) >= len(cuts)),
            ]
            rows = pa.StructArray.from_arrays([column.take(pa.array(order)) for column in columns], ["start", "stop", "digest", "whole"])
            return [pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(len(offsets))), pa.int32()), rows)]

        return run

    source = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return map_texts(source, "text", ("doc_id",), [StructField("chunks", kind)], start).select("doc_id", F.inline("chunks"))


def repeated_spans(df: DataFrame, text: str = "text", doc_id: str = "doc_id", least_run: int = LEAST_RUN) -> DataFrame:
    """(doc_id, spans): the byte spans of each document that earlier text holds already.

    Earlier means a smaller doc_id, or further up in the same document. Only documents with
    spans are returned. Copies of whole texts are covered at any length, other passages if at
    least ``least_run`` bytes are equal and hold a whole chunk. Rows that share an id count as one
    document; rows without an id are left alone.
    """
    source = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("doc_id is not null")
    found = chunks(source)
    # One number that orders chunks, so that the least can be kept while hashing.
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(10**10).cast("decimal(11,0)") + F.col("start")
    anchor = F.xxhash64("digest").alias("anchor")
    # Most chunks occur once. A short hash is enough to leave them out before digests are compared.
    often = found.groupBy(anchor).agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = stored(found.join(often, F.xxhash64("digest") == F.col("anchor"), "left_semi"), "frequent-chunks")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = found.join(first, "digest").select("doc_id", "start", "stop", "whole", anchor, (place > F.col("first")).alias("again"))
    repeated = stored(repeated, "repeated-chunks")
    copies = repeated.where("whole and again").select("doc_id", "start", "stop")
    # The first of equal texts has all their chunks, so the others take no part in what follows.
    parts = repeated.where("not whole").join(copies, "doc_id", "left_anti")
    again = parts.where("again")
    runs = again.groupBy("doc_id").agg(spans.merged(F.collect_list(F.struct("start", "stop"))).alias("runs")).select("doc_id", F.inline("runs"))
    runs = runs.where(F.col("stop") - F.col("start") >= least_run)

    along = Window.partitionBy("doc_id").orderBy("start")
    inner = (F.lag("stop").over(along) == F.col("start")) & (F.lead("start").over(along) == F.col("stop"))
    outer = stored(again.select("anchor", F.coalesce(inner, F.lit(False)).alias("inner")).where("not inner").select("anchor").distinct(), "outer-chunks")
    # Every string of that length which touches upon the chunk lies within these bytes.
    begin = F.greatest(F.col("start") - (least_run - 1), F.lit(0))
    around = parts.join(outer, "anchor", "left_semi").select("doc_id", "anchor", begin.alias("start"), (F.col("stop") + (least_run - 1) - begin).alias("size"))
    long = source.where(F.octet_length("text") >= least_run)
    every = runs.unionByName(repeated_around(long, around, least_run)).unionByName(copies)
    return stored(every.groupBy("doc_id").agg(spans.merged(F.collect_list(F.struct("start", "stop"))).alias("spans")), "repeated-spans")
