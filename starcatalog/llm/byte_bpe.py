"""Byte-level byte-pair encoding that finds the pieces of a text without regular expressions.

Byte-level tokenizers cut a text into pieces before they merge: runs of letters, of digits or of
other signs, each with one space in front, English endings such as 'll, and white space. Where a
text is cut depends on the classes of its characters alone, so an automaton over the classes finds
the cuts. Each class is a function from state to state. Functions can be composed in any grouping,
so all states of a long text follow from one prefix scan over an array, as a running sum would.

The pieces are merged once each and remembered. The place of every token in its text is kept, so
that any range of tokens can be decoded, and attributed to the text it stands for.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from .texts import TextFunction, lists, map_texts, runs
from .tokens import WordTable, end_to_end

# Classes of characters. Some letters have their own, for the endings 's 't 'm 'd 're 've 'll.
END, BLANK, ONE_SPACE, NUMBER, SIGN, QUOTE, LETTER, STMD, RV, L, E = range(11)
LETTERS = (LETTER, STMD, RV, L, E)
# What the automaton has just read.
START, IN_BLANKS, AFTER_SPACE, IN_NUMBER, IN_SIGNS, IN_LETTERS, AT_QUOTE, AT_QUOTE_RV, AT_QUOTE_L, ENDING = range(10)
# Marks: a piece starts at this character, or at the one before.
HERE, BEFORE = 1, 2

PIECES_KEPT = 100_000
DECODED_TOKENS = 250_000


def step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and the marks to set, when a character of this class follows."""
    if state == AT_QUOTE and kind in (STMD, RV, L):
        return {STMD: ENDING, RV: AT_QUOTE_RV, L: AT_QUOTE_L}[kind], 0
    if (state, kind) in ((AT_QUOTE_RV, E), (AT_QUOTE_L, L)):
        return ENDING, 0
    marks = 0
    if state in (AT_QUOTE_RV, AT_QUOTE_L):  # no ending after all: the letter started a piece
        state, marks = IN_LETTERS, BEFORE
    if state == AT_QUOTE:
        state = IN_SIGNS
    if kind == END:
        return START, marks | HERE
    blank = state in (IN_BLANKS, AFTER_SPACE)
    if kind in (BLANK, ONE_SPACE):
        return AFTER_SPACE if kind == ONE_SPACE else IN_BLANKS, marks | (0 if blank else HERE)
    if blank:  # the last white space goes its own way, or with what follows if it is a space
        marks |= BEFORE
    if kind in LETTERS:
        reached = IN_LETTERS
    elif kind == NUMBER:
        reached = IN_NUMBER
    else:
        reached = IN_SIGNS if kind == SIGN or state in (IN_SIGNS, AFTER_SPACE) else AT_QUOTE
    joined = state == AFTER_SPACE or state == reached
    return reached, marks | (0 if joined else HERE)


class Automaton:
    """The functions of all classes, closed under composition, with a table that composes them."""

    def __init__(self, n_states: int = 10, n_kinds: int = 11):
        table = [[step(state, kind) for state in range(n_states)] for kind in range(n_kinds)]
        self.marks = np.array([[marks for _, marks in row] for row in table], np.uint8)
        identity = tuple(range(n_states))
        own = [tuple(state for state, _ in row) for row in table]
        known = {identity: 0}
        for function in own:
            known.setdefault(function, len(known))
        queue = list(known)
        while queue:
            first = queue.pop()
            for then in own:
                both = tuple(then[state] for state in first)
                if both not in known:
                    known[both] = len(known)
                    queue.append(both)
        functions = np.array(list(known))
        self.reached = functions[:, START].astype(np.uint8)
        self.of_kind = np.array([known[function] for function in own], np.uint16)
        composed = [[known[tuple(then[first])] for then in functions] for first in functions]
        self.size, self.compose = len(known), np.array(composed, np.uint16).ravel()

    def states(self, kinds: np.ndarray) -> np.ndarray:
        """The state after each character."""
        return self.reached[self._scan(self.of_kind[kinds])]

    def _then(self, first: np.ndarray, then: np.ndarray) -> np.ndarray:
        return self.compose.take(first.astype(np.int32) * self.size + then)

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """At each place, all functions up to there composed.

        The array is cut into as many blocks as a block has places. All blocks are scanned side by
        side, then the blocks' totals, and what came before a block is composed with each place.
        """
        side = int(np.ceil(np.sqrt(len(functions))))
        blocks = np.zeros(side * side, np.uint16)
        blocks[: len(functions)] = functions
        blocks = np.ascontiguousarray(blocks.reshape(side, side).T)
        for i in range(1, side):
            blocks[i] = self._then(blocks[i - 1], blocks[i])
        if side > 1:
            total = blocks[-1][:-1]
            before = self._scan(total) if side > 2 else total
            blocks[:, 1:] = self._then(before[None, :], blocks[:, 1:])
        return blocks.T.ravel()[: len(functions)]

    def piece_starts(self, kinds: np.ndarray) -> np.ndarray:
        """Places where a piece starts. An END counts as a piece of its own."""
        states = self.states(kinds)
        marks = self.marks[kinds, np.concatenate([[START], states[:-1]])]
        starts = (marks & HERE) > 0
        starts[:-1] |= (marks[1:] & BEFORE) > 0
        return np.flatnonzero(starts)


@functools.cache
def automaton() -> Automaton:
    return Automaton()


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point.

    Which characters are letters, numbers and white space is asked of the tokenizer library,
    because other libraries follow other versions of Unicode.
    """
    single = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, SIGN, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        matches = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary
        for first in range(0, 0x110000, 0x800):  # in blocks, which keeps the worker small
            if first != 0xD800:  # surrogates, which no text holds
                found = bytes(matches("".join(map(chr, range(first, first + 0x800))))).decode()
                classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    for kind, characters in ((ONE_SPACE, " "), (QUOTE, "'"), (STMD, "stmd"), (RV, "rv"), (L, "l"), (E, "e")):
        classes[[ord(c) for c in characters]] = kind
    return classes


def pieces(texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
    """The pieces of all texts in order, and how many each text has."""
    joined = "\n".join([*texts, ""])
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kinds = character_classes()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    kinds[ends] = END
    starts = automaton().piece_starts(kinds)
    bounds = np.append(starts, len(joined)).tolist()
    own = kinds[starts] != END
    found = [joined[a:b] for a, b, kept in zip(bounds[:-1], bounds[1:], own.tolist(), strict=True) if kept]
    return found, np.diff(np.searchsorted(starts[own], ends), prepend=0)


def read_ranks(source: str) -> dict[bytes, int]:
    """The ranks in the text of a rank file: a token in base 64 and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, source.splitlines())}


class PieceTable(WordTable):
    """Token ids of the pieces met so far."""

    def __init__(self, ranks: dict[bytes, int], max_pieces: int):
        # The pattern takes a whole piece, so the library merges it and never splits it.
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        super().__init__(None, max_pieces)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, lengths = end_to_end([self.merge(word) for word in words])
        return ids, np.cumsum(lengths) - lengths, lengths


@functools.lru_cache(maxsize=1)
def piece_table(ranks: str) -> PieceTable:
    """The worker's table; tasks that reuse the worker share it."""
    return PieceTable(read_ranks(ranks), PIECES_KEPT)


@functools.lru_cache(maxsize=1)
def vocabulary(ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens laid end to end by id, and where each starts."""
    by_token = read_ranks(ranks)
    tokens = [b""] * (max(by_token.values(), default=-1) + 1)
    for token, rank in by_token.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def encode(df: DataFrame, ranks: str, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus the tokens of each row's whole text.

    ``ids`` has their ids, and ``packed`` the same as little-endian 32-bit numbers, the form in which
    training reads them. ``offsets`` has the byte of the text's UTF-8 form at which each starts.
    ``ranks`` is the text of a rank file. Null and empty texts have empty arrays. Strings that name
    special tokens are ordinary text. Repeated rows give repeated results.
    """
    ints = ArrayType(IntegerType(), containsNull=False)

    def start() -> TextFunction:
        table, (_, starts) = piece_table(ranks), vocabulary(ranks)

        def run(texts: pa.Array) -> list[pa.Array]:
            found, counts = pieces(texts.to_pylist())
            rows = table.rows(found)
            ids = table.gather(rows)
            ends = np.concatenate([[0], np.cumsum(table.lengths[rows])])
            lengths = np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])
            places = np.concatenate([[0], np.cumsum(np.diff(starts)[ids])])
            first = places[np.cumsum(lengths) - lengths]
            packed = _binary(np.asarray(ids, "<u4"), 4 * lengths)
            return [lists(ids, lengths, pa.int32()), packed, lists(places[:-1] - np.repeat(first, lengths), lengths, pa.int32())]

        return run

    fields = [StructField("ids", ints), StructField("packed", BinaryType()), StructField("offsets", ints)]
    return map_texts(df, text, keep, fields, start)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow array that cuts ``data`` into values of the given numbers of bytes."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def decode(df: DataFrame, ranks: str, ids: str = "ids", offsets: str = "offsets", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus ``decoded``, the bytes that each row's tokens stand for.

    Each token is laid down where its offset says, counted from the first one. So a row may hold
    any range of a text's tokens; its bytes may then begin or end within a character. Null or empty
    arrays give no bytes.
    """
    none = F.array().cast("array<int>")
    source = df.select(*(F.col(f"`{c}`") for c in keep), F.coalesce(F.col(f"`{ids}`"), none).alias("__ids"), F.coalesce(F.col(f"`{offsets}`"), none).alias("__offsets"))
    schema = source.drop("__ids", "__offsets").schema.add(StructField("decoded", BinaryType()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, starts = vocabulary(ranks)
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column(len(keep))), np.int64)
            for offset, length in runs(sizes, DECODED_TOKENS):
                part = batch.slice(offset, length)
                texts = _laid_down(part.column(len(keep)), part.column(len(keep) + 1), tokens, starts)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], texts], names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def _laid_down(ids: pa.Array, offsets: pa.Array, known: np.ndarray, starts: np.ndarray) -> pa.Array:
    counts = np.asarray(pc.list_value_length(ids), np.int64)
    tokens, places = np.asarray(ids.flatten()), np.asarray(offsets.flatten(), np.int64)
    sizes = starts[tokens + 1] - starts[tokens]
    held = np.flatnonzero(counts)
    last = np.cumsum(counts)[held] - 1
    first = places[last - counts[held] + 1]
    lengths = np.zeros(len(counts), np.int64)
    lengths[held] = places[last] + sizes[last] - first
    ends = np.cumsum(lengths)
    # For each byte of the output, the byte of the known tokens that goes there.
    moved = starts[tokens] - (places + np.repeat((ends - lengths)[held] - first, counts[held]))
    data = known[np.arange(ends[-1] if len(ends) else 0) + np.repeat(moved, sizes)]
    return _binary(data, lengths)
