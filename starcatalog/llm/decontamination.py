"""Find benchmark passages in training documents by winnowed fingerprints.

Of the hashes of short word runs, only the least in each window of 13 words is kept. A passage of
13 words that a document shares with a benchmark item has the same least hash in both, so joining
these few hashes misses no shared passage. Only windows around a joined hash are then compared
word by word. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import stored


WINDOW = 13
RUN = 4  # words that are hashed together
# Words are ASCII letters and digits and all other characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _starts(items: str, width: int) -> Column:
    """The positions, from 1, of all runs of ``width`` array elements."""
    last = F.size(items) - width + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _with_minima(df: DataFrame, length: int, name: str) -> DataFrame:
    """Adds to a table with ``words`` the least run hash in each window of ``length`` words.

    Explode such a column with the outer variants only: for the others the planner adds a filter
    on the array's size and moves it below, where it would compute the words anew for each word.
    """
    run = min(RUN, length)
    hashed = F.transform(_starts("words", run), lambda i: F.xxhash64(*(F.get("words", i + (j - 1)) for j in range(run))))
    least = F.transform(_starts("__runs", length - run + 1), lambda i: F.array_min(F.slice("__runs", i, length - run + 1)))
    return df.withColumn("__runs", hashed).withColumn(name, least).drop("__runs")


def benchmark_windows(benchmark: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """(item_id, length, fingerprint, passage): every window of 13 words of every item.

    An item of fewer words is one window; one without words, null included, has none.
    """
    items = benchmark.select(F.col(f"`{item_id}`").alias("item_id"), _words(F.col(f"`{text}`")).alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))).where("length > 0")
    items = stored(items.withColumn("words", _lowered("words")), "benchmark-words")
    parts = [items.select("item_id", "length", F.lit(0).cast("long").alias("fingerprint"), F.lit("").alias("passage")).limit(0)]
    for length in _lengths(items):
        found = _with_minima(items.where(F.col("length") == length), length, "minima")
        found = found.select("item_id", "length", "words", F.posexplode_outer("minima").alias("at", "fingerprint"))
        parts.append(found.select("item_id", "length", "fingerprint", _passage(F.col("at"), length).alias("passage")))
    windows = parts[0]
    for part in parts[1:]:
        windows = windows.unionByName(part)
    return windows.where(F.col("fingerprint").isNotNull()).distinct()


def _lengths(windows: DataFrame) -> list[int]:
    """The window lengths in use: 13, and fewer words for each length of a shorter item."""
    return sorted(row.length for row in windows.select("length").distinct().collect())


def _lowered(words: str) -> Column:
    return F.transform(words, _ascii_lower)


def _passage(at: Column, length: int) -> Column:
    return F.array_join(F.slice("words", at + 1, length), " ")


def contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", benchmark_text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit and item_ids, an array in string order.

    ``n_hit`` counts the document's words that lie in an occurrence of a benchmark window, and
    ``item_ids`` names the items with such windows. Null and empty texts have no words. Rows that
    share an id share their hits; an empty benchmark hits nothing.
    """
    windows = stored(benchmark_windows(benchmark, benchmark_text, item_id), "benchmark-windows")
    lengths = _lengths(windows)
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    measured = source.select("doc_id", _words(_ascii_lower(F.col("text"))).alias("words"))
    for length in lengths:
        measured = _with_minima(measured, length, f"minima_{length}")
    kept = [F.array_distinct(f"minima_{n}").alias(f"minima_{n}") for n in lengths]
    measured = stored(measured.select("doc_id", F.size("words").cast("long").alias("n_words"), *kept), "document-fingerprints")

    hits = None
    for length in lengths:
        own = windows.where(F.col("length") == length)
        prints = stored(own.select("fingerprint").distinct(), "benchmark-fingerprints")
        met = measured.select("doc_id", F.explode(f"minima_{length}").alias("fingerprint")).join(prints, "fingerprint")
        met = stored(met.distinct(), "shared-fingerprints")
        found = _extended(source, met, own, length)
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return measured.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    hits = stored(hits, "benchmark-hits")
    covered = hits.groupBy("doc_id").agg(_covered(F.sort_array(F.collect_set(F.struct("start", "stop")))).alias("n_hit"))
    named = hits.select("doc_id", "length", "passage").distinct().join(windows.select("length", "passage", "item_id").distinct(), ["length", "passage"])
    named = named.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (
        measured.select("doc_id", "n_words")
        .join(covered.join(named, "doc_id"), "doc_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )


def _extended(source: DataFrame, met: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, stop, length, passage) of the document windows that equal a benchmark window.

    ``met`` has the fingerprints that a document shares with the benchmark. The planner
    broadcasts the ids of these documents if they are few, so that the other texts don't move.
    """
    ids = stored(met.select("doc_id").distinct(), "documents-to-compare")
    wanted = met.groupBy("doc_id").agg(F.collect_set("fingerprint").alias("wanted"))
    words = source.join(ids, "doc_id", "left_semi").select("doc_id", _words(_ascii_lower(F.col("text"))).alias("words"))
    words = _with_minima(words, length, "minima").join(wanted, "doc_id")
    places = F.filter(_starts("minima", 1), lambda i: F.array_contains("wanted", F.element_at("minima", i)))
    passages = F.transform(places, lambda i: F.struct((i - 1).alias("start"), _passage(i - 1, length).alias("passage")))
    found = words.select("doc_id", F.inline_outer(passages))
    known = windows.select("passage").distinct()
    return found.join(known, "passage", "left_semi").select(
        "doc_id", "start", (F.col("start") + length).alias("stop"), F.lit(length).alias("length"), "passage"
    )


def _covered(spans: Column) -> Column:
    """How many positions sorted (start, stop) spans cover together."""
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(span["stop"] - F.greatest(span["start"], state["to"]), F.lit(0))
        return F.struct((state["n"] + fresh).alias("n"), F.greatest(state["to"], span["stop"]).alias("to"))

    return F.aggregate(spans, begin, add, lambda state: state["n"])


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """True if benchmark passages make up at least a twentieth of a document's words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
