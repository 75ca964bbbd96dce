"""Quality rules whose failures are judged per document and per host.

A host whose documents mostly fail is not trusted with the rest. A host with few documents says
little by itself, so its failure rate is shrunk towards that of all hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ..workspace import shared_dir, stored
from .texts import map_texts

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Running text has next to none; tables, markup remains and garbled pages have many.
MOST_SYMBOLS_PERCENT = 10


def count_text(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 3-word windows.

    Words are runs of bytes other than space and U+0009 to U+000D. Lines end at line feeds; one
    that holds a word and equals an earlier one is repeated.
    """
    words = text.split()
    joined = b"".join(words)
    # Bytes 80 to BF continue a character.
    chars = len(joined) if joined.isascii() else len(joined.decode())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    repeated = np.zeros(len(words), bool)
    for i, window in enumerate(windows):
        first = seen.setdefault(window, i)
        if first != i:
            repeated[first : first + 3] = True
            repeated[i : i + 3] = True
    return int(repeated.sum())


def count_texts(df: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus the counts of every row's whole text; null counts as empty."""

    def start():
        def run(texts: pa.Array) -> list[pa.Array]:
            rows = [count_text(t) for t in texts.cast(pa.binary()).to_pylist()]
            return [pa.array(column, type=pa.int64()) for column in (zip(*rows, strict=True) if rows else [[]] * len(COUNTS))]

        return run

    return map_texts(df, text, keep, [StructField(name, LongType()) for name in COUNTS], start)


def judge(df: DataFrame, host: str = "source", most_failing: float = 0.5, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its counts, ``base_failed``, and ``kept``, the verdict on it.

    ``base_failed`` tells of fewer than 50 words or more than half of them in repeated windows. A
    document fails by that, or by more than one symbol to ten words. Word lengths and repeated
    lines are counted but not judged: among documents that pass, labelled good ones have them as
    the others do. A host is rejected, with all its documents, when its shrunk failure rate is
    above ``most_failing``. The prior is a beta distribution with the mean and the variance of the
    hosts' own rates. Documents without a host are judged by themselves only. Repeated rows are
    judged each; an empty table gives an empty result.
    """
    source = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{host}`").alias("host"), F.col(f"`{text}`").alias("text"))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    failed = F.col("base_failed") | (100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("n_words"))
    shared_dir(df.sparkSession)
    # Read twice, for the hosts and for the result; a few numbers a row, so the texts are read once.
    counted = count_texts(source, keep=("doc_id", "host")).withColumn("base_failed", base_failed).withColumn("failed", failed).checkpoint()
    # Stored, so that the planner knows its size and leaves the rows of a large host where they are.
    verdicts = stored(host_verdicts(counted, most_failing).select("host", "rejected"), "host-verdicts")
    return (
        counted.join(verdicts, "host", "left")
        .select("doc_id", *COUNTS, "base_failed", (~F.col("failed") & ~F.coalesce("rejected", F.lit(False))).alias("kept"))
    )


def host_verdicts(counted: DataFrame, most_failing: float) -> DataFrame:
    """Per host: documents, failures, the shrunk failure ``rate`` and ``rejected``."""
    hosts = (
        counted.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if("failed").alias("failures"))
    )
    own = F.col("failures") / F.col("n")
    mean, spread = F.col("mean"), F.greatest(F.col("spread"), F.lit(1e-6))
    # A beta distribution with this mean and variance has this sum of parameters.
    weight = F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0))
    prior = hosts.agg(F.avg(own).alias("mean"), F.var_pop(own).alias("spread")).select("mean", weight.alias("weight"))
    rate = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.crossJoin(prior).withColumn("rate", rate).select("host", "n", "failures", "rate", (F.col("rate") > most_failing).alias("rejected"))
