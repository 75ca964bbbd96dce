"""Spelling variants against a comparison of all pairs, on words made up for these tests."""

import random
import re
from collections import Counter

from starcatalog.llm import spelling


def one_edit(word):
    """All words of the tested letters that one edit makes."""
    letters = "abcdé"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def plain_variants(counts):
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in one_edit(word) - {word} if w in counts]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return sorted(rows)


def test_equals_all_pairs(spark):
    rng = random.Random(13)
    words = {"".join(rng.choices("abcdé", k=rng.randint(6, 7))) for _ in range(3000)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "abaaaa", "aabbaaaaa"}
    counts = {w: 5 ** rng.randint(1, 7) for w in sorted(words)}
    df = spark.createDataFrame([*counts.items(), ("aaaaab" * 2, 4)], "word string, n long").repartition(4)
    assert sorted((tuple(r) for r in spelling.spelling_variants(df).collect()), key=str) == sorted(plain_variants(counts), key=str)
    assert any(form and root != form for _, form, root, *_ in plain_variants(counts))


def test_words_of_texts(spark):
    texts = ["Straße ÉCOLE École naïveté, don'tcount×÷six", None, "", "abcdef" * 50_000, "short words only", "Straße Straße\x00STRASSE"] * 2
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{6,}", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    df = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    assert {r.word: r.n for r in spelling.word_counts(df).collect()} == want
    assert spelling.spelling_variants(spelling.word_counts(df.limit(0))).count() == 0
