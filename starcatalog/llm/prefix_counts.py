"""Exact token counts of text prefixes, to answer budget questions without encoding again.

The count of a prefix that ends after a word is the count of the prefix one word shorter plus
the tokens of that word, because byte-pair tokenizers never merge across the start of a word's
white space. One pass stores the running count after every word; a truncation to a budget, the
count of a prefix and a limit check are then searches in that table.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from tokenizers import Tokenizer

from .texts import TextFunction, lists, map_texts
from .tokens import WORDS, load_tokenizer, split_words, word_table


def prefix_token_counts(df: DataFrame, tokenizer_json: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus, for every row, the prefix table of its whole text.

    ``prefix_ends`` has the code points up to the end of each word and ``prefix_tokens`` the exact
    token count of the text up to there, without added special tokens. A null or empty text has
    empty arrays. Repeated rows give repeated results.
    """
    ints = ArrayType(IntegerType(), containsNull=False)

    def start() -> TextFunction:
        table = word_table(tokenizer_json)

        def count(texts: pa.Array) -> list[pa.Array]:
            distinct, words, lengths, n_words = split_words(texts)
            ends = _running(lengths, n_words)
            rows = table.rows(distinct)
            tokens = _running(table.lengths[rows][words], n_words)
            return [lists(ends, n_words, pa.int32()), lists(tokens, n_words, pa.int32())]

        return count

    return map_texts(df, text, keep, [StructField("prefix_ends", ints), StructField("prefix_tokens", ints)], start)


def _running(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Cumulative sums that start afresh with each run of the given lengths."""
    total = np.cumsum(values)
    before = np.concatenate([[0], total])[np.cumsum(lengths) - lengths]
    return total - np.repeat(before, lengths)


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def truncated(df: DataFrame, tokenizer_json: str, budget: int, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus ``truncated``, each text cut after at most ``budget`` tokens.

    The cut may lie inside a word, so it also serves text without spaces. A character of several
    tokens stays whole. A null or empty text gives an empty one.
    """

    def start() -> TextFunction:
        table, tokenizer = word_table(tokenizer_json), load_tokenizer(tokenizer_json)

        def cut(value: str) -> str:
            if not value:
                return value
            words = WORDS.findall(value)
            rows = table.rows(words)
            counts = np.cumsum(table.lengths[rows])
            whole = int(np.searchsorted(counts, budget, side="right"))
            if whole == len(words):
                return value
            left = budget - (int(counts[whole - 1]) if whole else 0)
            return "".join(words[:whole]) + start_of_word(words[whole], left, tokenizer)

        return lambda texts: [pa.array(map(cut, texts.to_pylist()), pa.string())]

    return map_texts(df, text, keep, [StructField("truncated", StringType())], start)


def start_of_word(word: str, budget: int, tokenizer: Tokenizer) -> str:
    """The longest start of a word that ends with one of its tokens and has at most ``budget``."""
    places = tokenizer.encode(word, add_special_tokens=False).offsets
    for n in range(min(budget, len(places)), 0, -1):
        end = places[n - 1][1]
        inside = n < len(places) and places[n][0] < end
        if not inside and len(tokenizer.encode(word[:end], add_special_tokens=False).ids) <= budget:
            return word[:end]
    return ""


def fitting_length(prefix_ends: Column, prefix_tokens: Column, budget: int) -> Column:
    """Code points of the longest prefix of whole words that has at most ``budget`` tokens.

    It is 0 where the first word is longer; ``truncated`` also cuts inside words.
    """
    fitting = F.size(F.filter(prefix_tokens, lambda n: n <= budget))
    return F.when(fitting > 0, F.try_element_at(prefix_ends, fitting)).otherwise(0)


def count_inside(text: str, prefix_ends: list[int], prefix_tokens: list[int], length: int, tokenizer: Tokenizer) -> int:
    """Exact tokens of the first ``length`` code points, also where they end inside a word.

    The table answers for the whole words; only the part of the cut word goes to the library.
    """
    words = bisect.bisect_right(prefix_ends, length)
    end, tokens = (prefix_ends[words - 1], prefix_tokens[words - 1]) if words else (0, 0)
    return tokens + len(tokenizer.encode(text[end:length], add_special_tokens=False).ids)
