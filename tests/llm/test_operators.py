"""Corpus operators against brute-force versions, on small texts made up for these tests."""

import os
import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcatalog.llm import (
    bpe,
    chunk_dedup,
    decontamination,
    host_rules,
    pii,
    prefix_counts,
    quality,
    simhash,
    spans,
    suffix_array,
    suffix_dedup,
    tokens,
    warc,
)
from starcatalog.operators import components

SYLLABLES = "tion er an the re st ou in ha ed é ñ ü".split()


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def made_up_texts():
    """Running text, copies, near copies, empty, null, odd characters and a very long text."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 150)) for _ in range(30)]
    shared = sentence(rng, 60)
    texts += [f"{sentence(rng, 20)} {shared} {sentence(rng, 15)}" for _ in range(5)]
    texts += [texts[3], texts[3], texts[4] + " end", None, "", " \t\n", "a", "\x1c..\x1d x", "<|endoftext|> b", "中文 " * 40, "x" * 5000, "ab " * 4000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that the operators make must not matter.
    rows = [(i, t, "h1", 0.0, "x", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, fingerprint string, start int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(docs, empty, name):
    source = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(source)
    encoded = bpe.encode(docs, source)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    text = {r.doc_id: r.decoded for r in bpe.decode(encoded, source).collect()}
    for i, t in enumerate(made_up_texts()):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i] == ids
        assert text[i] == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(empty, source).count() == 0


def test_a_batch_of_empty_texts_has_no_ids():
    source = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    encoder = bpe.ChunkEncoder(tokens.word_table(source))
    assert [ids.tolist() for ids in encoder.encode(pa.array(["", ""]))] == [[], []]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_in_one_call(name, monkeypatch):
    source = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(source)
    table = tokens.WordTable(tokens.load_tokenizer(source), 1000, tokens.PlainWords.for_file(source))
    # Made-up words, some with signs that could be taken for marks between words.
    odd = ["\0", " a\0b", " a\x01", "\x85", "\x85c", "x\x85", " <|endoftext|>", " <b>", " ’s", "  ", " 中文", " İx"]
    words = [*(" " + w for w in sentence(random.Random(5), 300).split()), "Start", "\n\n  don't", " 'S", " ''re!!", " 3.14%", *odd]
    words += [f" x{chr(c)}" for c in range(0x250) if chr(c) not in tokens.SPACE]
    calls = []
    merge = tiktoken.Encoding.encode_to_numpy
    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", lambda *a, **k: calls.append(1) or merge(*a, **k))
    for _ in range(2):
        for word, row in zip(words, table.rows(words), strict=True):
            assert table.gather(np.array([row])).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, repr(word)
    assert len(calls) == 1


def test_repeated_words_are_looked_up_once(monkeypatch):
    source = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    # Made-up texts with all kinds of white space, also where one text ends and the next begins.
    texts = [t or "" for t in made_up_texts()] + [f"a{c}{c}b{c}" for c in "\t\n \x1c\x85\xa0\u1680\u2003\u2028\u3000"] + [" a", "a ", " "]
    split = [tokens.WORDS.findall(t) for t in texts]
    looked_up, rows = [], tokens.WordTable.rows
    monkeypatch.setattr(tokens.WordTable, "rows", lambda table, words: looked_up.extend(words) or rows(table, words))
    monkeypatch.setattr(prefix_counts, "map_texts", lambda df, text, keep, fields, start: start())
    ends, counts = prefix_counts.prefix_token_counts(None, source)(pa.array(texts))
    assert sorted(looked_up) == sorted({w for words in split for w in words})
    assert ends.to_pylist() == [np.cumsum([len(w) for w in words]).tolist() for words in split]
    library = Tokenizer.from_str(source)
    assert [n[-1] if n else 0 for n in counts.to_pylist()] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_prefix_counts(docs, empty):
    source = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(source)
    table = prefix_counts.prefix_token_counts(docs, source)
    fitting = prefix_counts.fitting_length(table.prefix_ends, table.prefix_tokens, 20)
    texts = made_up_texts()

    def count(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    for r in table.select("*", prefix_counts.total_tokens(table.prefix_tokens).alias("n"), fitting.alias("fit")).collect():
        text = texts[r.doc_id] or ""
        assert r.n == count(text)
        for end, tokens in list(zip(r.prefix_ends, r.prefix_tokens))[:12]:
            assert tokens == count(text[:end])
        assert count(text[: r.fit]) <= 20
        for length in (0, 3, 17):
            assert prefix_counts.count_inside(text, r.prefix_ends, r.prefix_tokens, length, tokenizer) == count(text[:length])
    assert prefix_counts.prefix_token_counts(empty, source).count() == 0


@pytest.mark.parametrize("budget", [0, 1, 7, 20])
def test_truncation_inside_words(spark, docs, empty, budget):
    source = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(source)
    # Made-up texts without spaces, one of them with characters of several tokens each.
    unspaced = ["今日は良い天気ですね" * 40, "🦜🪿" * 30, "abcdefghij" * 5000, "short"]
    texts = dict(enumerate(made_up_texts())) | {1000 + i: t for i, t in enumerate(unspaced)}
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(unspaced)], "doc_id long, text string")
    got = prefix_counts.truncated(docs.select("doc_id", "text").unionByName(more), source, budget).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        whole = tokenizer.encode(text, add_special_tokens=False)
        assert text.startswith(r.truncated)
        n = len(tokenizer.encode(r.truncated, add_special_tokens=False).ids)
        assert n <= budget
        # At most the tokens of one character are left unused, or the text is whole.
        assert r.truncated == text or n > budget - 8, (text[:40], n)
        assert (r.truncated == text) == (len(whole.ids) <= budget)
    assert prefix_counts.truncated(empty, source, budget).count() == 0


def test_near_duplicates(spark, docs, empty):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if runs else 0

    prints = [expected(t) for t in made_up_texts()]
    root = list(range(len(prints)))
    for _ in prints:
        root = [min(root[j] for j in range(len(prints)) if bin(prints[i] ^ prints[j]).count("1") <= 2) for i in range(len(prints))]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (p, r) for i, (p, r) in enumerate(zip(prints, root, strict=True))}
    assert simhash.near_duplicates(empty).count() == 0


def test_close_pairs_misses_none(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(20)} | {0, 2**64 - 1, 2**63}
    for v in list(values):
        values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(4)}
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    got = {tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) % 2**64).count("1") <= 2}


def test_close_pairs_sends_no_points_to_the_driver(spark):
    values = spark.range(5000).select(F.xxhash64("id").alias("fingerprint")).distinct()
    pairs = simhash.close_pairs(values)
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_stars_and_repeated_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(100, 101), (5, 5), (300, 299)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {299: 299, 300: 299}


def test_suffix_arrays():
    rng = np.random.default_rng(0)
    for case in range(120):
        s = rng.integers(0, int(rng.integers(2, 6)), int(rng.integers(0, 60)))
        s = np.tile(s[:7], 8) if case % 3 == 0 else s
        order = suffix_array.suffix_array(s)
        assert order.tolist() == sorted(range(len(s)), key=lambda i: tuple(s[i:]))


def test_suffix_dedup_removes_exactly_the_repeated_strings(docs, empty, monkeypatch):
    def check():
        got = {r.doc_id: [(s.start, s.stop) for s in r.spans] for r in suffix_dedup.repeated_spans(docs).collect()}
        seen, want = set(), {}
        for i, text in enumerate(made_up_texts()):
            raw = (text or "").encode()
            covered = np.zeros(len(raw) + 2, bool)
            for at in range(len(raw) - 99):
                string = raw[at : at + 100]
                covered[at + 1 : at + 101] |= string in seen
                seen.add(string)
            edges = np.flatnonzero(np.diff(covered.astype(int)))
            if len(edges):
                want[i] = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        assert got == want

    check()
    monkeypatch.setattr(suffix_dedup, "MOST_AROUND", 2)  # anchors too frequent for a shard
    check()
    assert suffix_dedup.repeated_spans(empty).count() == 0


def test_suffix_dedup_compares_bytes_only_where_copies_begin_and_end(spark, monkeypatch):
    rng = random.Random(3)
    passage, *around = ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n)) for n in (20_000, 300, 300, 300, 300))
    compared = []

    def watched(texts, found, length):
        compared.append(found.count())
        return repeated_around(texts, found, length)

    repeated_around = suffix_dedup.repeated_around
    monkeypatch.setattr(suffix_dedup, "repeated_around", watched)
    rows = spark.createDataFrame([(0, around[0] + passage + around[1]), (1, around[2] + passage + around[3])], "doc_id long, text string")
    (got,) = suffix_dedup.repeated_spans(rows).collect()
    assert got.doc_id == 1 and len(got.spans) == 1
    assert 298 <= got.spans[0].start <= 300 and 20_300 <= got.spans[0].stop <= 20_302
    assert compared[0] < 20


def test_chunk_dedup_finds_shared_passages_and_leaves_clean_texts(docs, empty):
    got = {r.doc_id: r.spans for r in chunk_dedup.repeated_spans(docs).collect()}
    assert {31, 32, 33, 34, 35, 36} <= set(got) and not set(range(31)) & set(got)
    assert sum(s.stop - s.start for s in got[35]) >= 0.9 * len(made_up_texts()[35].encode())
    assert chunk_dedup.repeated_spans(empty).count() == 0


def test_chunk_dedup_leaves_out_chunks_that_occur_once(spark, monkeypatch):
    rows = {}

    def watched(df, name):
        table = stored(df, name)
        rows[name] = table.count()
        return table

    stored = chunk_dedup.stored
    monkeypatch.setattr(chunk_dedup, "stored", watched)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=5000)) for _ in range(3)] + ["short copy"] * 2
    chunk_dedup.repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert rows["frequent-chunks"] == 4  # the two copies, each as a chunk and as a whole


def test_chunk_dedup_measures_passages_past_their_outer_chunks(spark):
    rng = random.Random(8)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))

    passages = [letters(300) for _ in range(150)]
    texts = [letters(200) + p + letters(200) for p in passages * 2] + ["short copy"] * 2 + [letters(200) + "short copy"]
    # Equal strings of 80 bytes are too short, wherever they are cut.
    texts += [letters(200) + p[100:180] + letters(200) for p in passages]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: [(s.start, s.stop) for s in r.spans] for r in chunk_dedup.repeated_spans(rows).collect()}
    assert got.pop(301) == [(0, 10)]
    assert set(got) <= set(range(150, 300)) and len(got) >= 149
    # A byte or two beyond a passage may be equal by chance.
    assert all(start >= 195 and stop <= 505 for found in got.values() for start, stop in found)


def test_text_without_spans(spark):
    df = spark.createDataFrame([("añbcdef", [(4, 6), (0, 1), (5, 7)])], "text string, found array<struct<start: int, stop: int>>")
    row = df.withColumn("spans", spans.merged(df.found)).select(spans.without(df.text, spans.merged(df.found)).alias("kept"), spans.total(spans.merged(df.found)).alias("n")).first()
    assert (row.kept, row.n) == ("ñbf", 4)


def test_decontamination(spark, docs, empty):
    texts = made_up_texts()
    words = texts[7].split()
    items = [(1, " ".join(words[:20]).upper()), (2, " ".join(words[3:8])), (3, None), (4, ""), (2, texts[31]), (5, "ab ab ab ab"), (6, "never seen")]
    bench = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i : i + size])].add(str(item))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(docs, bench).collect()}
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids
        assert got[i] == (len(own), len(hit), sorted(found))
    assert decontamination.contamination(empty, bench).count() == 0
    assert {r.n_hit for r in decontamination.contamination(docs, bench.limit(0)).collect()} == {0}


def test_host_rules(spark, empty):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good, "fine") for i in range(8)] + [(10 + i, "too short", "poor") for i in range(30)] + [(50, good, "poor"), (51, good, None), (52, None, "fine")]
    got = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].kept and got[51].kept and not got[50].kept and not got[50].base_failed and not got[52].kept
    assert host_rules.count_text("a b c\na b c\n \n#é|\n".encode()) == (7, 9, 2, 1, 6)
    assert host_rules.judge(empty).count() == 0


def test_symbols_fail_documents_and_count_against_their_host(spark):
    good = " ".join(f"word{i}" for i in range(60))
    # Made-up garbled text: 7 symbols to 60 words are too many, 6 are not.
    garbled, nearly = good.replace("word1", "#ord1", 7), good.replace("word1", "#ord1", 6)
    rows = [(i, good, "fine") for i in range(20)] + [(30, garbled, "fine"), (31, nearly, "fine"), (32, garbled, None)]
    rows += [(100 + i, garbled, "poor") for i in range(30)] + [(200, good, "poor")]
    got = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if r.kept} == {*range(20), 31}


def test_quality_on_held_out_texts(spark, empty):
    rng = random.Random(2)
    good = [sentence(rng, 80) for _ in range(150)]
    poor = [" ".join(w + "###" for w in sentence(rng, 60).split()) for _ in range(75)] + [sentence(rng, 50).upper() + "!!" for _ in range(75)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + poor)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(5000, 1), (None, 0)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    right = [(got[i] >= quality.THRESHOLD) == (i < 150) for i in range(0, 300, 3)]
    assert sum(right) >= 97 and 0 <= got[900] == got[901] <= 1
    unlabelled = quality.fit(docs, labels.limit(0))
    assert quality.score(docs, unlabelled).where(f"score < {quality.THRESHOLD}").count() == 0
    assert quality.score(empty, unlabelled).count() == 0


def made_up_contacts():
    """Invented addresses and numbers in running text, for the tests of personal data."""
    rng = random.Random(6)
    kinds = [lambda: f"ann.{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com", lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)), lambda: "4111 1111 1111 1111", lambda: f"+1 (555) 010-{rng.randint(1000, 9999)}"]
    return [f"{sentence(rng, 12)} {kinds[i % 4]()} {sentence(rng, 12)} version {i}." for i in range(240)]


def test_rules_for_personal_data():
    text = "a@b.c x@y 1.2.3.999 1.2.3.4.5 or 4111-1111-1111-1111 or 4111111111111112 or +1 (555) 010-9999 é@"
    found = [(k, text[a:b]) for k, a, b in pii.rule_spans(text)]
    assert found == [("email", "a@b.c"), ("ip", "1.2.3.4"), ("card", "4111-1111-1111-1111"), ("phone", "+1 (555) 010-9999")]
    assert pii.rule_spans("a" * 200_000 + "@" + "1" * 200_000) == []


def test_tagger_on_held_out_texts_and_redaction(spark, docs, empty):
    texts = made_up_contacts()
    tagger = pii.train(texts[:180])
    tagged = pii.tagged_spans(texts[180:], tagger)
    want = [pii.rule_spans(t) for t in texts[180:]]
    found = sum(len(set(a) & set(b)) for a, b in zip(tagged, want, strict=True))
    assert found >= 0.9 * sum(map(len, want))
    rows = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts[180:])] + [(900, None, "k"), (901, "", "k")], "doc_id long, text string, base string")
    masked = {r.doc_id: r for r in pii.redact(rows, tagger).collect()}
    assert masked[900].text is None and masked[901].text == "" and masked[0].base == "k"
    assert all(not pii.rule_spans(r.text or "") for r in masked.values()) and "<EMAIL>" in masked[0].text
    spans_found = {r.doc_id: [tuple(s) for s in r.base] for r in pii.find(rows, tagger).collect()}
    assert spans_found[1] == want[1] and spans_found[900] == []
    assert pii.train_on(docs.where("doc_id < 5")) is None and pii.find(empty, None).count() == 0


def test_tagger_learns_spans_though_the_first_text_is_full_of_numbers():
    texts = made_up_contacts()
    numbers = " ".join(str(i) for i in range(40_000))
    tagger = pii.train([numbers, *texts[:180]])
    assert any(pii.tagged_spans(texts[180:], tagger))
    held = np.arange(10_000) >= 9_900
    chosen = pii.drawn(held, 400)
    assert len(set(chosen.tolist())) == 400 and held[chosen].sum() == 100 and chosen[150] > 2_000
    assert pii.drawn(~held, 400).size == 400 and held[pii.drawn(~held, 400)].sum() == 100


def test_archives_are_read_whole_in_any_ranges(spark):
    rng = random.Random(3)
    html = [sentence(rng, 300) for _ in range(40)] + [None, "", "same", "same"] + ["".join(chr(rng.randrange(32, 0x2000)) for _ in range(60_000))]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\n", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, payload string")
    archives = warc.write_archives(pages.repartition(2))
    for split in (997, 50_000, 10**9):
        rows = {r.record_id: r for r in warc.read_archives(archives, split).collect()}
        assert len(rows) == len(html)
        for i, h in enumerate(html):
            row, raw = rows[warc.ID.format(i)], (h or "").encode()
            first = next(j for j, other in enumerate(html) if (other or "") == (h or ""))
            assert row.payload_bytes == len(raw) and row.payload_digest == warc.payload_digest(raw)
            assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", warc.ID.format(first)))
            assert row.payload is None if first != i else bytes(row.payload) == raw
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0
