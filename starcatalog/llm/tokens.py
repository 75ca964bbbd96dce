"""Encode text with a public tokenizer file, each distinct word once per worker.

Byte-pair tokenizers split text at white space before they merge, so a word together with the
white space in front of it encodes alike in any text. ``WordTable`` keeps the ids of the words
it has seen. New ones are encoded many at a time, because a call costs more than a word.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections import defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from .texts import flat_bytes

# The Unicode white space that tokenizers split at. Python's \s also has U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
IS_SPACE = np.array([re.match(f"[{SPACE}]", chr(c)) is not None for c in range(0x3002)])  # the last stands for all above

# Words of these characters are normalized and split alike by every Unicode version. Those with "<"
# are left out, because they may hold special tokens.
PLAIN = re.compile("[\t-\r -;=-~\xa1-\u012f\u0131-\u024f]")
IS_PLAIN = np.array([PLAIN.match(chr(c)) is not None for c in range(0x251)])  # the last stands for all above
# Where byte-level tokenizers split text if their file gives no pattern.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Signs that no plain word has. One ends a piece, as the end-of-word suffix does; the other, which is
# white space, stands between words.
WORD_END, BETWEEN = "\0", "\x85"

_loaded: dict[str, WordTable] = {}


def load_tokenizer(source: str) -> Tokenizer:
    """A tokenizer from the JSON text of its file, without truncation and padding.

    It keeps to one thread, because the other cores have tasks of their own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_table(source: str, max_words: int = 100_000) -> WordTable:
    """The worker's table for this tokenizer; tasks that reuse the worker share it."""
    key = hashlib.sha256(source.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = WordTable(load_tokenizer(source), max_words, PlainWords.for_file(source))
    return _loaded[key]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabularies of byte-level tokenizers.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, as WORDS finds them, without a Python string for each.

    Returns the distinct words, the place among them of each word in turn, the code points of each
    word, and the number of words of each text.
    """
    data, offsets = flat_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
    space = IS_SPACE[np.minimum(codes, len(IS_SPACE) - 1)]
    starting = space.copy()
    starting[1:] &= ~space[:-1]
    bounds = np.searchsorted(places, offsets)
    starting[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(starting)
    ends = np.append(places[starts], len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
    return words.dictionary.to_pylist(), np.asarray(words.indices), np.diff(starts, append=len(codes)), np.diff(np.searchsorted(starts, bounds))


class PlainWords:
    """The merges of a tokenizer file, for words of common Latin characters.

    The library spends most of its time on normalizing and splitting. Here both are done with
    few calls, and the merges run on bytes. An end-of-word suffix is a byte that merges first.
    ``for_file`` gives None for files with steps that are not covered.
    """

    def __init__(self, model: dict, steps: list[str], pattern: str):
        self.steps, self.pattern = steps, regex.compile(f"{BETWEEN}|{pattern}")
        self.suffix, known = model["end_of_word_suffix"] or "", byte_characters()
        end = WORD_END.encode()

        def raw(token: str) -> bytes:
            marked = bool(self.suffix) and token.endswith(self.suffix)
            return bytes(known[c] for c in (token.removesuffix(self.suffix) if marked else token)) + (end if marked else b"")

        ranks = {bytes([b]): b for b in range(256)}
        if self.suffix:
            ranks |= {bytes([b]) + end: 256 + b for b in range(256)}
        for pair in model["merges"]:
            ranks.setdefault(raw("".join(pair if isinstance(pair, list) else pair.split(" "))), len(ranks))
        # Tokens with a byte 0 of their own are left out: no plain word has it, and it ends pieces here.
        ids = {raw(token): i for token, i in model["vocab"].items() if all(known.get(c) for c in token.removesuffix(self.suffix))}
        self.ids = np.array([ids.get(token, -1) for token in ranks], np.int32)
        pieces = f"[^{WORD_END}]+{WORD_END}" if self.suffix else pattern
        self.merges = tiktoken.Encoding("merges", pat_str=pieces, mergeable_ranks=ranks, special_tokens={BETWEEN: len(ranks)})

    @classmethod
    def for_file(cls, source: str) -> PlainWords | None:
        file = json.loads(source)

        def parts(step: dict | None, name: str) -> list[dict]:
            return (step or {}).get(name, [step] if step else [])

        steps = [s["type"] for s in parts(file["normalizer"], "normalizers")]
        split = parts(file["pre_tokenizer"], "pretokenizers")
        kinds = [s["type"] for s in split]
        model = file["model"]
        if model["type"] != "BPE" or not {*steps} <= {"NFC", "Replace", "Lowercase"} or any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "ignore_merges")):
            return None
        if kinds == ["ByteLevel"] and not steps and split[0]["use_regex"] and not split[0]["add_prefix_space"]:
            return cls(model, steps, BYTE_LEVEL_SPLIT)
        if kinds == ["Split", "ByteLevel"] and split[0]["invert"] and split[0]["behavior"] == "Removed" and not split[1]["use_regex"]:
            pattern = split[0]["pattern"]["Regex"]
            # Words are split together, so no piece may reach into the white space between them.
            return None if regex.search(pattern, BETWEEN) else cls(model, steps, pattern)
        return None

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each word has."""
        text = BETWEEN.join(words)
        if "NFC" in self.steps:
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self.steps:
            text = text.lower()
        if self.suffix:
            text = WORD_END.join([*self.pattern.findall(text), ""])
        found = self.merges.encode_to_numpy(text, allowed_special="all")
        between = found == len(self.ids)
        lengths = np.diff(np.flatnonzero(between), prepend=-1, append=len(found)) - 1
        return self.ids[found[~between]], lengths


def plain_words(words: list[str]) -> np.ndarray:
    """Which words have plain characters only."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    plain = np.ones(len(words), bool)
    plain[np.searchsorted(ends, np.flatnonzero(~IS_PLAIN[np.minimum(codes, len(IS_PLAIN) - 1)]), side="right")] = False
    return plain


def end_to_end(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after the other, and how many each word has."""
    return np.fromiter((i for ids in encoded for i in ids), np.int32), np.fromiter(map(len, encoded), np.int64, len(encoded))


class WordTable:
    """Token ids of distinct words; starts afresh when it holds more than ``max_words``."""

    def __init__(self, tokenizer: Tokenizer, max_words: int, plain: PlainWords | None = None):
        self.tokenizer = tokenizer
        self.plain = plain
        self.max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next row
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """What the library gives for each text as one piece."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of single words, by their merges if they are plain, else by the library.

        With the ids come the place where those of each word start, and their number.
        """
        plain = plain_words(words) if self.plain else np.zeros(len(words), bool)
        order = np.argsort(~plain, kind="stable")
        ordered = [words[i] for i in order.tolist()]
        n_plain = int(plain.sum())
        ids, lengths = end_to_end(self.encode_whole(ordered[n_plain:]))
        if n_plain:
            own, sizes = self.plain.encode(ordered[:n_plain])
            ids, lengths = np.concatenate([own, ids]), np.concatenate([sizes, lengths])
        place = np.argsort(order)
        return ids, (np.cumsum(lengths) - lengths)[place], lengths[place]

    def rows(self, words: list[str]) -> np.ndarray:
        """The table row of each word; new words are encoded together."""
        if len(self.index) > self.max_words:
            self._clear()
        known = len(self.index)
        rows = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if len(self.index) > known:
            ids, starts, lengths = self.encode_words(list(islice(self.index, known, None)))
            self.starts = np.concatenate([self.starts, len(self.ids) + starts])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
        return rows

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the words in these rows, one after the other."""
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + lengths, lengths)]
