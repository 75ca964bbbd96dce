"""Word phrases that stand together more often than their parts suggest, counted exactly.

Counting every phrase of a corpus moves about as much data as the corpus holds. So a sample proposes
which phrases may be frequent, and a full pass counts those and their border: the phrases that are
not proposed themselves but whose parts all are. No other phrase can be frequent unless one of the
border is. Where a phrase of the border, or a word, turns out frequent without having been
proposed, another pass counts the phrases that it opens up, until none is left. The counts are
therefore those of the whole corpus, whatever the sample missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import stored
from .texts import runs

# A phrase never reaches across these characters; blanks part words within a piece.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
SEPARATOR = np.isin(np.arange(256), np.frombuffer(BREAKS + BLANKS, np.uint8))
BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))

# Texts whose phrases are counted together before they are sent on.
COUNTED_BYTES = 8_000_000
# Size of the filter that tells tasks which phrases are proposed. It is fixed: where more phrases
# are proposed than it can tell apart, more are counted than needed, and none is missed.
FILTER_BITS = 1 << 27
BUCKET_BITS = 32_768  # of Spark's bitmap functions
NO_LANGUAGE = "und"
SEED = 42  # that of Spark's xxhash64
RANKED_PARTS = 32
# Products of counts pass 64 bits.
SCORE = "CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))) DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))"


class PhraseFilter:
    """A set of phrases as bits at the places their codes name. It may hold others by chance."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseFilter:
        """The phrases (lang, phrase) of a table."""
        place = F.pmod(code(F.col("lang"), F.col("phrase")), F.lit(FILTER_BITS)) + 1
        buckets = phrases.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for bucket, held in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect():
            at = (bucket - 1) * BUCKET_BITS // 8
            bits[at : at + len(held)] = np.frombuffer(held, np.uint8)
        return cls(bits)

    def has(self, codes: np.ndarray) -> np.ndarray:
        place = codes & np.uint64(FILTER_BITS - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def code(lang: Column, phrase: Column) -> Column:
    """A number for each phrase of a language, made of the hashes of its words."""
    return F.aggregate(F.split(phrase, " "), F.xxhash64(lang), lambda done, word: F.shiftleft(done, 1).bitwiseOR(F.shiftrightunsigned(done, 63)).bitwiseXOR(F.xxhash64(word)))


def _then(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The codes of phrases one word longer."""
    return ((codes << np.uint64(1)) | (codes >> np.uint64(63))) ^ words


def phrase_counts(langs: pa.Array, texts: list[bytes], longest: int, proposed: PhraseFilter | None, counted: PhraseFilter | None) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of the phrases in these texts whose parts are all in ``proposed``.

    A phrase has two parts, without its last and without its first word. Phrases whose parts are
    all in ``counted`` are left out, and then so are single words. None stands for every phrase.
    The empty phrase counts the words.
    """
    flat = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)  # bytes: only A-Z
    inside = ~SEPARATOR[flat]
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # a text ends in a separator
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(flat[inside])]).dictionary_encode()
    ids, vocabulary = np.asarray(words.indices, np.int64), words.dictionary
    hashes = np.fromiter((xxhash.xxh64_intdigest(word, SEED) for word in vocabulary.to_pylist()), np.uint64, len(vocabulary))[ids]
    piece = np.cumsum(BREAK[flat], dtype=np.int32)[starts]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    names = langs.dictionary_encode()
    lang = np.asarray(names.indices, np.int64)[np.searchsorted(ends, starts, side="right")]
    of_lang = np.array([xxhash.xxh64_intdigest(name, SEED) for name in names.dictionary.to_pylist()], np.uint64)

    def rows(chosen: np.ndarray, size: int) -> pa.RecordBatch:
        """The distinct phrases of this size that start at the chosen words, with their numbers."""
        key, shorter = lang[chosen], {}
        for k in range(size):
            if k > 1:  # number the phrases so far, so that no key outgrows 64 bits
                coded = pa.array(key).dictionary_encode()
                key, shorter[k] = np.asarray(coded.indices, np.int64), np.asarray(coded.dictionary)
            key = key * len(vocabulary) + ids[chosen + k]
        distinct = pa.array(key).value_counts()
        key, parts = np.asarray(distinct.field("values")), []
        for k in reversed(range(size)):
            key, word = np.divmod(key, len(vocabulary))
            key = shorter[k][key] if k in shorter else key
            parts.insert(0, vocabulary.take(pa.array(word)))
        phrase = pc.binary_join_element_wise(*parts, b" ") if parts else pa.array([b""] * len(key))
        return pa.record_batch([names.dictionary.take(pa.array(key)), phrase.cast(pa.string()), distinct.field("counts")], ["lang", "phrase", "n"])

    every = np.arange(len(ids))
    if counted is None:
        yield rows(every, 0)
        yield rows(every, 1)
    codes = _then(of_lang[lang], hashes)
    for size in range(2, min(longest, len(ids)) + 1):
        here = every[: len(ids) - size + 1]
        chosen = piece[here] == piece[here + size - 1]
        if proposed:
            held = proposed.has(codes)
            chosen &= held[:-1] & held[1:]
        if counted:
            held = counted.has(codes)
            chosen &= ~(held[:-1] & held[1:])
        if chosen.any():
            yield rows(here[chosen], size)
        codes = _then(codes[:-1], hashes[size - 1 :])


def count(df: DataFrame, longest: int, proposed: PhraseFilter | None = None, counted: PhraseFilter | None = None) -> DataFrame:
    """``phrase_counts`` of a table (lang, text), summed over all rows."""
    sc = df.sparkSession.sparkContext
    filters = sc.broadcast((proposed, counted))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, length in runs(np.asarray(pc.binary_length(batch["text"]), np.int64), COUNTED_BYTES):
                part = batch.slice(offset, length)
                yield from phrase_counts(part["lang"], part["text"].cast(pa.binary()).to_pylist(), longest, *filters.value)

    found = df.select("lang", "text").mapInArrow(run, "lang string, phrase string, n long")
    # The tasks have summed their own counts, so another sum before the shuffle would not pay.
    return found.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(df: DataFrame, least: int, longest: int = 3, sampled: int = 10) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to ``longest`` words that occur ``least`` times or more.

    ``df`` has (lang, text) without nulls. One text in ``sampled`` is in the sample, where a phrase
    is proposed if it occurs twice, or as often as a phrase twice too rare would, if that is more.
    """
    sample = df.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(sampled)) == 0)
    shorter = F.size(F.split("phrase", " ")) < longest
    proposed = PhraseFilter.of(count(sample, longest - 1).where((F.col("n") >= max(2, least // (2 * sampled))) & shorter))
    counted, found = None, None
    while True:
        passed = stored(count(df, longest, proposed, counted).where(F.col("n") >= least), "frequent-phrases")
        found = passed if found is None else found.unionByName(passed)
        frequent = PhraseFilter.of(passed.where(shorter))
        if not (frequent.bits & ~proposed.bits).any():
            return found
        proposed, counted = PhraseFilter(proposed.bits | frequent.bits), proposed


def _joined(words: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    df: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered: int = 50, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Per language, the ``top`` phrases of 2 to ``longest`` words by how closely they hold together.

    Columns: lang, rank, phrase, a, l, r, n, score. A phrase that occurs ``a`` times is cut in two
    where the parts, which occur ``l`` and ``r`` times, predict it best; its score is a * a / (l * r)
    in millionths, rounded down. Phrases are left out if a longer one accounts for ``covered``
    percent of their occurrences. ``n`` counts the language's words. Texts without a language count
    as ``und``; null and empty texts have no words. Repeated rows count each time.
    """
    source = df.select(F.coalesce(F.col(f"`{lang}`"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(f"`{text}`").alias("text")).where("text <> ''")
    found = frequent_phrases(source, least, longest)
    words = found.where("phrase = ''").select("lang", "n")
    phrases = found.where("phrase <> ''").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    phrases = phrases.withColumn("size", F.size("words"))
    candidates = phrases.where("size > 1")

    cuts = candidates.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined("words", 1, F.col("k")).alias("first"), _joined("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    cut = F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")
    weakest = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(F.min(cut).alias("cut"))

    inner = candidates.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("lang", "a", "words", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("start"))
    longer = inner.groupBy("lang", _joined("words", F.col("start"), F.col("k")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.lit(100) * F.col("longer") < F.lit(covered) * F.col("a"), F.lit(True)))

    order = (F.desc("cut.score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for groups in (("lang", part), ("lang",)):  # no task ranks all phrases of a language
        own = own.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    return own.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
