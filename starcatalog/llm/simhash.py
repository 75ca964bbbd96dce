"""Near-duplicate documents by SimHash fingerprints, compared through their bit counts.

A fingerprint is cut into segments of two bits, and each segment is mapped to its number of ones.
Fingerprints that differ in k bits have count vectors at most k apart, summed over the segments.
So close fingerprints are found as close points on a grid, and then compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ..workspace import shared_dir
from ..operators.components import connected_components
from .texts import map_texts

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles."""
    words = text.lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist(), strict=True)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, shingle: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every row's whole text.

    Texts of fewer words than a shingle are one shingle; texts without words, null included,
    have the fingerprint zero.
    """
    source = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def start():
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()], type=pa.int64())]

    return map_texts(source, "text", ("doc_id",), [StructField("fingerprint", LongType())], start)


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """(a, b) with a < b for all fingerprints that differ in 1 to ``distance`` bits (2 at most).

    ``prints`` has distinct values in ``fingerprint``. Two count vectors at most two apart have a
    grid point at most one step from both. So each fingerprint goes to its own point and to those
    one step away, and only fingerprints that meet at a point are compared.
    """
    if distance not in (1, 2):
        raise ValueError("close_pairs compares fingerprints of at most 1 or 2 differing bits")
    value = F.col("fingerprint")
    other = F.shiftrightunsigned(value, 1)
    # Each pair of bits of the point holds the number of ones, 0 to 2, in that pair of the value.
    both = F.shiftleft(value.bitwiseAND(other).bitwiseAND(F.lit(LOW_BITS)), 1)
    point = value.bitwiseXOR(other).bitwiseAND(F.lit(LOW_BITS)).bitwiseOR(both)
    # Flipping the lower bit or both bits of a pair counts one up or down, or gives 3: no such count.
    steps = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(flip).cast("long"), 2 * i) for i in range(SEGMENTS) for flip in (1, 3)))
    placed = (
        prints.select(value, point.alias("own"), F.explode(steps).alias("step"))
        .select(value, F.col("own").bitwiseXOR(F.col("step")).alias("point"))
        .where(F.col("point").bitwiseAND(F.shiftrightunsigned("point", 1)).bitwiseAND(F.lit(LOW_BITS)) == 0)
    )
    left, right = placed.withColumnRenamed("fingerprint", "a"), placed.withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    # The planner takes the exploded fingerprints for as few as before, and would broadcast them.
    return left.join(right.hint("merge"), "point").where(close).select("a", "b").distinct()


def near_duplicates(
    df: DataFrame, shingle: int = 3, distance: int = 2, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per document: doc_id, fingerprint, and component_id, the least id of its group.

    A group holds the documents that links of at most ``distance`` differing bits connect. Equal
    fingerprints are one point, so copies cost no pairs. Texts without words share a fingerprint
    and a group. An empty table gives an empty result.
    """
    shared_dir(df.sparkSession)
    found = fingerprints(df, shingle, text, doc_id).checkpoint()
    values = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = connected_components(close_pairs(values, distance)).withColumnRenamed("node", "fingerprint")
    rooted = values.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
