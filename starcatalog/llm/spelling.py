"""Spelling variants of words, each led back to the form that the corpus uses most.

Two words are near if one inserted, deleted or replaced character makes them equal. One such edit
leaves one half of a word as it is. So the longer word contributes its two halves, and the other the
grams that can be equal to one: those as long as a half, and at most one place away from where it
stands. Only words that meet in such a piece are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import stored
from .texts import slices

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 6


def word_counts(df: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(word, n) of all words of at least ``shortest`` letters, with A to Z in lower case.

    Words are runs of Latin letters, as long as possible. Null and empty texts have none.
    """
    letters = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, length in slices(batch.column(0)):
                texts = batch.column(0).slice(offset, length).cast(pa.binary()).to_pylist()
                found = Counter(letters.findall(b"\n".join(texts).lower().decode()))  # bytes: only A-Z
                yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    source = df.select(F.col(f"`{text}`").alias("text")).where("text <> ''")
    return source.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of words (word, n) that one edit makes equal, both ways."""
    size = F.length("word")
    half = F.floor(F.col("size") / 2).cast("int")

    def piece(start, length, right: bool):
        return F.struct(F.substring("word", start + 1, length).alias("piece"), F.lit(right).alias("right"))

    halves = words.withColumn("size", size)
    halves = halves.select(F.col("word").alias("long"), F.col("n").alias("long_n"), "size", F.inline(F.array(piece(F.lit(0), half, False), piece(half, F.col("size") - half, True))))
    # ``size`` is that of the word whose halves are looked for: the same, or one more.
    grams = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("size"))
    moved = half - (F.col("size") - size)
    grams = grams.select("word", "n", "size", F.inline(F.array(piece(F.lit(0), half, False), piece(moved, F.col("size") - half, True))))
    met = halves.join(grams, ["piece", "right", "size"]).where((F.col("word") != F.col("long")) & (F.levenshtein("word", "long", 1) == 1))
    both = F.array(
        F.struct(F.col("word").alias("word"), F.col("long").alias("near"), F.col("long_n").alias("near_n")),
        F.struct(F.col("long").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return met.select(F.inline(both)).distinct()


def spelling_variants(words: DataFrame, least: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word (word, n) that occurs ``least`` times.

    ``form`` is the most frequent near word, the first by code point of equals, if it is at least
    ``ratio`` times as frequent as the word; else null. ``root`` is where the forms lead to in the
    end, the word itself if it has none. ``words`` has one row per word.
    """
    words = stored(words.where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("frequent", -F.col("best.n") >= ratio * F.col("n"))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("frequent"), F.col("best.word")).alias("form"), F.when(F.col("frequent"), -F.col("best.n")).alias("form_n"))
    found = stored(found, "word-forms")
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, root) to the end. Each round doubles the steps taken, and each step leads to a
    more frequent word, so there are few."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        forms = reached.drop("moved")
        if reached.where("moved").isEmpty():
            return forms
