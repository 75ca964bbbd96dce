"""Uniform names and works under several keys, against plain Python versions."""

import re
from collections import Counter, defaultdict

import pytest

from starcatalog import jobs
from starcatalog.functions.text import WHITESPACE
from starcatalog.plans import catalog as cat
from starcatalog.plans import works
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def single_spaced(text):
    return re.sub(f"[{WHITESPACE}]+", " ", text).strip(WHITESPACE)


def plain_names(titles):
    rows = []
    for attribute, column in (("genero", "listed_in"), ("pais", "country"), ("elenco", "cast")):
        spellings, keys, named = defaultdict(Counter), {}, set()
        for t in titles:
            for name in map(single_spaced, (t[column] or "").split(",")):
                if name.lower() not in ("", "desconhecido"):
                    spellings[name.lower()][name] += 1
                    keys.setdefault(name.lower(), len(keys) + 1)
                    named.add((t["show_id"], name.lower()))
        best = {m: min(c, key=lambda s: (-c[s], s)) for m, c in spellings.items()}
        rows += [(attribute, show_id, keys[m], best[m]) for show_id, m in named]
    return sorted(rows, key=repr)


def test_uniform_names(spark, folder):
    titles = jobs.dedup_keep_first(spark, folder).orderBy("row_pos").collect()
    assert rows_of_spark(jobs.uniform_name_dimensions(spark, folder)) == plain_names(titles)


def plain_works(titles, actors):
    """Compare all pairs of titles, then follow the links."""
    def known(text):
        text = single_spaced(text or "").lower()
        return None if text in ("", "desconhecido") else text

    same, people = defaultdict(list), {}
    for t in titles:
        if t["show_id"] is not None:
            people[t["show_id"]] = ({known(t["director"])} - {None}, {known(a) for a in actors[t["show_id"]]} - {None})
            key = (known(t["title"]), known(t["type"]), t["release_year"])
            if None not in key:
                same[key].append(t["show_id"])
    links = defaultdict(set)
    for group in same.values():
        for a in group:
            links[a] |= {b for b in group if people[a][0] & people[b][0] or people[a][1] & people[b][1]}
    rows = []
    for title in people:
        work, queue = {title}, [title]
        while queue:
            new = links[queue.pop()] - work
            work |= new
            queue += new
        rows.append((title, min(work), len(work)))
    return sorted(rows, key=repr)


def check_works(spark, raw):
    actors = defaultdict(list)
    for r in cat.cast_mentions(cat.clean_titles(raw, "2025-01-01")).collect():
        actors[r["show_id"]].append(r["ator"])
    titles = cat.standardized_titles(cat.filled_titles(cat.kept_titles(raw))).join(raw.select("row_pos"), "row_pos").collect()
    want = plain_works(titles, actors)
    assert rows_of_spark(works.same_works(raw)) == want
    return want


def test_works_of_the_catalog(spark, folder):
    check_works(spark, jobs.catalog_rows(spark, folder))


def test_works_in_chains_and_large_groups(spark):
    # Made-up titles for this test: a chain through shared actors, and copies that share a director.
    def title(i, name, director, cast, year=2000):
        return (i, f"k{i}", " movie", name, director, cast, None, None, year, None, None, None, None)

    rows = [title(i, "The  Chain" if i % 2 else "the chain ", None, f"A{i}, a{i + 1}, Desconhecido") for i in range(60)]
    rows += [title(100 + i, "Copy", "D", None) for i in range(300)]
    rows += [title(500, "Copy", "D", None, None), title(501, None, "D", None), title(502, None, "D", None), title(503, "Copy", "", "DESCONHECIDO"), title(504, "Copy", " ", "DESCONHECIDO"), title(505, "Copy", "E", "D")]
    columns = ", ".join(f"`{c}` {'long' if c in ('row_pos', 'release_year') else 'string'}" for c in cat.RAW_COLUMNS)
    want = check_works(spark, spark.createDataFrame(rows, columns))
    assert {n for _, _, n in want} == {1, 60, 300}
