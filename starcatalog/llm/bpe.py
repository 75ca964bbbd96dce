"""Byte-pair encoding and decoding that encodes passages shared by documents once.

Texts are cut into chunks where a rolling hash of their content says so. A chunk that a worker
has met before, in any document, is not encoded again; its ids are taken from memory. A cut may
fall inside a word, so the ids at both sides of it are provisional: the words around the cut are
encoded together, in a window whose ids must agree with those of its neighbours. Where they don't,
the whole text is encoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from .rolling import cut_points
from .texts import TextFunction, flat_bytes, lists, map_texts
from .tokens import WORDS, WordTable, load_tokenizer, split_words, word_table

CHUNK_MEAN, CHUNK_LEAST, CHUNK_MOST = 2048, 512, 65_536
# Chunks that a worker remembers; some 5 kB each.
CHUNKS_KEPT = 2_000
DECODED_ROWS = 500


def encode(df: DataFrame, tokenizer_json: str, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus ``ids``, the token ids of the whole text of every row.

    ``tokenizer_json`` is the text of a tokenizer file. The ids are those the tokenizer library
    gives without added special tokens, truncation or padding. A null or empty text has no ids.
    """

    def start() -> TextFunction:
        encoder = ChunkEncoder(word_table(tokenizer_json))

        def run(texts: pa.Array) -> list[pa.Array]:
            encoded = encoder.encode(texts)
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            return [lists(np.concatenate([np.zeros(0, np.int32), *encoded]), lengths, pa.int32())]

        return run

    return map_texts(df, text, keep, [StructField("ids", ArrayType(IntegerType(), containsNull=False))], start)


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the chunks."""

    def __init__(self, words: WordTable):
        self.words = words
        self.chunks: dict[bytes, tuple[np.ndarray, int, int, str, str]] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = flat_bytes(texts)
        cuts = cut_points(data, offsets, CHUNK_MEAN, CHUNK_LEAST, CHUNK_MOST)
        raw = data.tobytes()
        bounds = [*cuts.tolist(), len(raw)]  # only the end if all texts are empty
        pieces = [raw[a:b] for a, b in pairwise(bounds)]
        self._learn(pieces)
        return [self._joined(pieces[a:b]) for a, b in pairwise(np.searchsorted(cuts, offsets).tolist())]

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode the chunks not met before, with the id counts of their first and last words."""
        if len(self.chunks) > CHUNKS_KEPT:
            self.chunks = {}
        new = [p for p in dict.fromkeys(pieces) if p not in self.chunks]
        distinct, words, _, n_words = split_words(pa.array(new, pa.string()))
        rows = self.words.rows(distinct)[words]
        for piece, (start, end) in zip(new, pairwise([0, *np.cumsum(n_words).tolist()]), strict=True):
            own = rows[start:end]
            sizes = self.words.lengths[own[[0, -1]]].tolist()
            self.chunks[piece] = (self.words.gather(own), *sizes, distinct[words[start]], distinct[words[end - 1]])

    def _joined(self, pieces: list[bytes]) -> np.ndarray:
        """Ids of a text from those of its chunks, with the words around each cut encoded again."""
        if not pieces:
            return np.zeros(0, np.int32)
        parts = [self.chunks[p] for p in pieces]
        if len(parts) == 1:
            return parts[0][0]
        if any(len(first) + len(last) >= len(p.decode()) for p, (_, _, _, first, last) in zip(pieces, parts, strict=True)):
            # A chunk of one or two words has no settled middle to agree with.
            return self._whole(pieces)
        out = []
        for i, (ids, n_first, n_last, first, _) in enumerate(parts):
            if i:
                before, after = pieces[i - 1].decode(), pieces[i].decode()
                repaired = self._repair(before, after, parts[i - 1][4], first)
                if repaired is None:
                    return self._whole(pieces)
                out.append(repaired)
            out.append(ids[n_first if i else 0 : len(ids) - n_last if i < len(parts) - 1 else len(ids)])
        return np.concatenate(out)

    def _repair(self, before: str, after: str, last: str, first: str) -> np.ndarray | None:
        """Ids of the two words that meet at a cut, or None if no window settles them.

        The window takes in one more settled word at each side. Its ids must begin and end with
        the ids those words have by themselves, so that it can take its place between them.
        """
        left = WORDS.findall(before[max(0, len(before) - len(last) - 64) : len(before) - len(last)])[-1:]
        right = WORDS.findall(after[len(first) : len(first) + 64])[:1]
        window, *edges = self.words.encode_whole(["".join([*left, last, first, *right]), "".join(left), "".join(right)])
        head, tail = edges
        settled = len(window) - len(tail)
        if window[: len(head)] == head and window[settled:] == tail and settled >= len(head):
            return np.array(window[len(head) : settled], np.int32)
        return None

    def _whole(self, pieces: list[bytes]) -> np.ndarray:
        return np.array(self.words.encode_whole([b"".join(pieces).decode()])[0], np.int32)


def decode(df: DataFrame, tokenizer_json: str, ids: str = "ids", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus ``decoded``, the text of each row's ids, special tokens included.

    Null or empty ids give the empty text.
    """
    source = df.select(*(F.col(f"`{name}`") for name in keep), F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>")).alias("__ids"))
    schema = source.drop("__ids").schema.add(StructField("decoded", StringType()))

    def run(batches):
        tokenizer = load_tokenizer(tokenizer_json)
        size = max(tokenizer.get_vocab(with_added_tokens=True).values(), default=-1) + 1
        table = pa.array([tokenizer.id_to_token(i) or "" for i in range(size)])
        for batch in (b.slice(at, DECODED_ROWS) for b in batches for at in range(0, len(b), DECODED_ROWS)):
            found = batch.column(len(keep))
            if tokenizer.decoder is None:  # the library then joins the tokens with spaces
                tokens = pa.ListArray.from_arrays(pc.subtract(found.offsets, found.offsets[0]), table.take(found.flatten()))
                texts = pc.binary_join(tokens, " ")
            else:
                texts = pa.array(tokenizer.decode_batch(found.to_pylist(), skip_special_tokens=False), type=pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def as_text(ids: str) -> Column:
    """Decimal ids joined by one space."""
    return F.array_join(F.col(ids).cast("array<string>"), " ")
