"""Phrases against a plain count of all of them, on texts made up for these tests."""

import random
import re
from collections import Counter

import pytest

from starcatalog.llm import collocations


def plain_collocations(rows, least, longest, top, covered=50):
    f, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            ws = [w for w in re.split("[ \t]+", piece) if w]
            words[lang] += len(ws)
            f.update((lang, *ws[i : i + k]) for k in range(1, longest + 1) for i in range(len(ws) - k + 1))
    found = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    out = []
    for (lang, *ws), a in found.items():
        cuts = [(10**6 * a * a // (l * r), k, l, r) for k in range(1, len(ws)) for l, r in [(f[(lang, *ws[:k])], f[(lang, *ws[k:])])]]
        text = " ".join(ws)
        if not any(p[0] == lang and len(p) > len(ws) + 1 and f" {text} " in f" {' '.join(p[1:])} " and 100 * n >= covered * a for p, n in found.items()):
            score, _, l, r = min(cuts)
            out.append((lang, -score, -a, text.encode(), text, l, r))
    out.sort()
    ranks = Counter()
    rows = []
    for lang, score, a, _, text, l, r in out:
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], text, -a, l, r, words[lang], -score))
    return rows


def made_up_rows():
    rng = random.Random(12)
    vocabulary = ["The", "the", "of", "é", "É", "x\x00", "naïve", "a", *(f"w{i}" for i in range(60))]
    phrases = ["new york city", "as well as", "a a a a", "of the"]

    def text():
        return "".join(rng.choice([*rng.choices(vocabulary, k=6), rng.choice(phrases)]) + rng.choice("      \t,.\n") for _ in range(rng.randint(0, 60)))

    rows = [(rng.choice(["en", "de", None, ""]), text()) for _ in range(300)]
    return [*rows, *rows[:20], ("en", None), ("en", ""), ("fr", "..."), ("en", "long way home " * 20_000), ("de", " ")]


@pytest.mark.parametrize("least, longest, sampled, top", [(10, 3, 10, 2000), (4, 4, 10**9, 25), (3, 2, 1, 2000)])
def test_equals_a_plain_count(spark, least, longest, sampled, top, monkeypatch):
    monkeypatch.setattr(collocations, "COUNTED_BYTES", 20_000)
    if sampled != 10:  # with an empty sample every phrase is found by further passes, with all rows in one
        frequent = collocations.frequent_phrases
        monkeypatch.setattr(collocations, "frequent_phrases", lambda df, least, longest: frequent(df, least, longest, sampled))
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(df, least, longest, top).collect())
    assert got == sorted(plain_collocations(rows, least, longest, top))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
