"""Remove every byte that lies in a long string which occurs earlier in the corpus.

Equal strings must meet in one task to be compared. Each string of the given length holds an
anchor, a short gram chosen by its content, so equal strings have equal anchors. Where all bytes
around two equal anchors are equal, a digest of them says so. Where they differ, one of each kind is
gathered in shards by anchor. Each shard sorts the suffixes of its bytes; equal strings then stand
side by side, which the common prefixes of neighbours show.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField
from pyspark.sql.types import _parse_datatype_string as parse_type

from ..workspace import stored
from . import spans
from .rolling import anchors
from .suffix_array import common_prefixes, suffix_array
from .texts import flat_bytes, map_texts

LENGTH = 100
GRAM = 24
SHARD_BYTES = 1_500_000
# An anchor with more different surroundings than this is compared by string digests instead, so
# that no shard outgrows a task's memory.
MOST_AROUND = 15_000


def _anchors(df: DataFrame, length: int) -> DataFrame:
    """(doc_id, anchor, start, size, digest) for texts (doc_id, text): the bytes of all strings
    around one anchor.

    Digests are compared for equal anchors only, so 64 bits are enough to tell the bytes apart.
    """
    kind = parse_type("array<struct<anchor: long, start: int, size: int, digest: long>>")

    def start():
        def run(texts: pa.Array) -> list[pa.Array]:
            data, offsets = flat_bytes(texts)
            places, counts, hashes = anchors(data, offsets, min(GRAM, length), length)
            sizes, raw = counts + length - 1, data.tobytes()
            digests = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(places.tolist(), (places + sizes).tolist(), strict=True)], np.uint64)
            bounds = np.searchsorted(places, offsets)
            places = places - np.repeat(offsets[:-1], np.diff(bounds))
            columns = [pa.array(hashes), pa.array(places, pa.int32()), pa.array(sizes, pa.int32()), pa.array(digests.view(np.int64))]
            rows = pa.StructArray.from_arrays(columns, ["anchor", "start", "size", "digest"])
            return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)]

        return run

    return map_texts(df, "text", ("doc_id",), [StructField("anchors", kind)], start).select("doc_id", F.inline("anchors"))


def repeated_spans(df: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """(doc_id, spans): merged byte spans covered by ``length``-byte strings that start earlier.

    Earlier means in a document with a smaller id, or further up in the same one. Strings never
    cross documents and are judged on the texts as given. Only documents with spans are returned.
    Ids must be unique; rows without an id are left alone.
    """
    source = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    source = source.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    # Copies of a whole text are settled at once and take no part in what follows.
    digests = source.select("doc_id", F.octet_length("text").alias("size"), F.md5("text").alias("digest"), F.xxhash64("text").alias("hash"))
    least = digests.groupBy("digest", "hash", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(digests.join(least, ["digest", "hash", "size"]).where("doc_id > first").select("doc_id", "size"), "copied-texts")
    different = source.join(copies, "doc_id", "left_anti")

    # One shuffle by anchor tells for each place whether the bytes around it came before, and whether
    # other bytes stand around the same anchor. Only the first place of each kind is compared further.
    place, anchor = F.struct("doc_id", "start"), Window.partitionBy("anchor")
    found = _anchors(different, length).withColumn("first", F.min(place).over(Window.partitionBy("anchor", "digest")))
    found = found.withColumn("several", F.min("digest").over(anchor) != F.max("digest").over(anchor)).withColumn("again", place > F.col("first"))
    found = stored(found.where("again or several").select("doc_id", F.when(~F.col("again"), F.col("anchor")).alias("anchor"), "start", "size"), "repeated-anchors")
    again = found.where("anchor is null").select("doc_id", "start", (F.col("start") + F.col("size")).alias("stop"))
    whole = copies.select("doc_id", F.lit(0).alias("start"), F.col("size").alias("stop"))
    every = repeated_around(different, found.where("anchor is not null"), length).unionByName(again).unionByName(whole)
    return stored(every.groupBy("doc_id").agg(spans.merged(F.collect_list(F.struct("start", "stop"))).alias("spans")), "repeated-spans")


def repeated_around(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, stop) covered by ``length``-byte strings that occur earlier around an equal anchor.

    ``found`` has (doc_id, anchor, start, size), the bytes around each anchor in ``texts``
    (doc_id, text), at least ``length`` of them. What reaches beyond a text is cut off.
    """
    wanted = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "size", "anchor"))).alias("wanted"))
    around = (
        texts.join(wanted, "doc_id")
        .select("doc_id", F.col("text").cast("binary").alias("raw"), F.inline("wanted"))
        .select("doc_id", "anchor", "start", F.substring("raw", F.col("start") + 1, F.col("size")).alias("bytes"))
    )
    around = stored(around, "repeated-surroundings")
    place = F.struct("doc_id", "start")
    first = stored(around.groupBy("anchor", "bytes").agg(F.min(place).alias("first")), "different-surroundings")
    # Equal surroundings after the first ones are covered from end to end.
    narrow = around.select("anchor", F.md5("bytes").alias("digest"), "doc_id", "start", F.octet_length("bytes").alias("size"))
    again = narrow.join(first.select("anchor", F.md5("bytes").alias("digest"), "first"), ["anchor", "digest"]).where(place > F.col("first"))
    again = again.select("doc_id", "start", (F.col("start") + F.col("size")).alias("stop"))

    pieces = first.select("anchor", "first.*", "bytes")
    met = stored(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchors-to-compare")
    n_bytes = first.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(1 + n_bytes // SHARD_BYTES)).alias("shard")
    sharded = pieces.join(met.where(F.col("n") <= MOST_AROUND), "anchor", "left_semi").select(shard, "doc_id", "start", "bytes")
    by_suffix = sharded.groupBy("shard").applyInArrow(lambda found: repeated_in_shard(found, length), "doc_id long, start int, stop int")
    by_digest = _by_digest(pieces.join(met.where(F.col("n") > MOST_AROUND), "anchor", "left_semi"), length)
    return again.unionByName(by_suffix).unionByName(by_digest).distinct()


def _by_digest(pieces: DataFrame, length: int) -> DataFrame:
    """Like ``repeated_in_shard``, one row per string, for anchors too frequent for one shard."""
    offsets = F.sequence(F.lit(0), F.octet_length("bytes") - length)
    strings = pieces.select("doc_id", "start", "bytes", F.explode(offsets).alias("offset")).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), F.md5(F.substring("bytes", F.col("offset") + 1, F.lit(length))).alias("digest")
    )
    place = F.struct("doc_id", "start")
    first = strings.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = strings.join(first, "digest").where(place > F.col("first"))
    return again.select("doc_id", "start", (F.col("start") + length).alias("stop"))


def repeated_in_shard(found: pa.Table, length: int) -> pa.Table:
    """(doc_id, start, stop) covered by strings that occur earlier among these pieces of text."""
    found = found.combine_chunks()
    sizes = np.asarray(pc.binary_length(found["bytes"]), dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(int((sizes + 1).sum()), np.int16)  # a zero ends each piece
    inside = np.ones(len(symbols), bool)
    inside[begins + sizes] = False
    symbols[inside] = np.frombuffer(b"".join(found["bytes"].to_pylist()), np.uint8).astype(np.int16) + 1

    order = suffix_array(symbols)
    heads = common_prefixes(symbols, order, length) < length
    piece = np.repeat(np.arange(len(sizes)), sizes + 1)[order]
    offset = order - begins[piece]
    # Only strings that are equal to a neighbour and end within their piece matter.
    equal = (~heads | np.append(~heads[1:], False)) & (offset + length <= sizes[piece])
    group, piece, offset, order = np.cumsum(heads)[equal], piece[equal], offset[equal], order[equal]
    doc, start = np.asarray(found["doc_id"])[piece], np.asarray(found["start"])[piece] + offset
    ranked = np.lexsort((start, doc, group))
    group, doc, start, order = group[ranked], doc[ranked], start[ranked], order[ranked]
    leads = np.flatnonzero(np.diff(group, prepend=-1))
    lead = np.repeat(leads, np.diff(leads, append=len(group)))
    # A place that two pieces of one document share is no repetition.
    later = (doc != doc[lead]) | (start != start[lead])
    doc, start, order = (x[later][np.argsort(order[later])] for x in (doc, start, order))
    opens = np.diff(order, prepend=-2) != 1
    closes = np.append(opens[1:], True)[: len(order)]
    return pa.table({"doc_id": pa.array(doc[opens], pa.int64()), "start": pa.array(start[opens], pa.int32()), "stop": pa.array(start[closes] + length, pa.int32())})
