"""Byte-level encoding against the tokenizer library, on texts made up for these tests."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from starcatalog.llm import byte_bpe, jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], jobs.MULTILINGUAL_RANKS).read_text()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})


def odd_texts():
    rng = random.Random(11)
    texts = ["".join(rng.choices("stmdrvleabS''  \n\t\r 1½.,é中\x1c\x00🙂́", k=rng.randint(0, 12))) for _ in range(5000)]
    return [*texts, None, "", "'", "'l", " ", "they'll've <|endoftext|>", "x" * 300_000, " " * 50_000, "word " * 250_000, *texts[:50]]


def test_encoding_and_decoding_equal_the_library(spark, ranks, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    encoded = byte_bpe.encode(docs, ranks)
    got = {r.doc_id: r for r in encoded.collect()}
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode(encoded, ranks).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i].ids == ids
        assert decoded[i] == (text or "").encode()
        sizes = [len(library.decode_single_token_bytes(t)) for t in ids]
        assert got[i].offsets == [0, *np.cumsum(sizes).tolist()][: len(ids)]
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_any_range_of_tokens_can_be_decoded(spark, ranks, library):
    text = "The cat's 12 naïve friends — 中文 — they'll come."
    part = byte_bpe.encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks).selectExpr(
        "doc_id", "slice(ids, 4, 9) AS ids", "slice(offsets, 4, 9) AS offsets")
    ids = library.encode_ordinary(text)[3:12]
    assert bytes(byte_bpe.decode(part, ranks).first().decoded) == library.decode_bytes(ids)


def test_digests_of_documents(spark, library, tmp_path):
    rows = [(1, "one 'two' three"), (2, None), (3, "one 'two' three"), (4, "ü" * 1000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.byte_encoded_documents(spark, str(tmp_path)).collect()}
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), (text or "").encode())]
        assert got[i] == (len(ids), *digests)
