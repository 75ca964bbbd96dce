"""Approximate monitoring figures stay within their stated error of the exact figures."""

import os

import pytest

from starcatalog import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def test_cardinalities_within_five_percent(spark, folder):
    exact = {r["dimension"]: r["members"] for r in jobs.dimension_cardinalities(spark, folder).collect()}
    est = {r["dimension"]: r["members_estimate"] for r in jobs.approx_dimension_cardinalities(spark, folder).collect()}
    assert set(est) == {"dim_genero", "dim_pais", "dim_elenco"}
    for name, value in est.items():
        assert abs(value - exact[name]) <= 0.05 * exact[name]


def test_top_actors_within_bound(spark, folder):
    counts = {r["ator"]: r["n"] for r in jobs.explode_cast(spark, folder).groupBy("ator").count().withColumnRenamed("count", "n").collect()}
    n_all = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[:10][-1]
    got = jobs.approx_top_actors(spark, folder).collect()
    assert len(got) == min(10, len(counts))
    for r in got:
        assert abs(r["n_estimate"] - counts[r["ator"]]) <= 0.001 * n_all
        assert counts[r["ator"]] >= tenth - 0.002 * n_all


def test_minute_quantiles_within_rank_error(spark, folder):
    clean = jobs._clean(spark, folder)
    values = sorted(r[0] for r in clean.where("type = 'Movie' AND duracao_minutos IS NOT NULL").select("duracao_minutos").collect())
    m = len(values)
    got = jobs.approx_movie_minutes_quantiles(spark, folder).collect()
    assert [r["q"] for r in got] == ([0.25, 0.5, 0.75, 0.9] if m else [])
    for r in got:
        ranks = [i + 1 for i, v in enumerate(values) if v == r["minutes"]]
        assert ranks, "the value comes from the data"
        assert min(abs(k - r["q"] * m) for k in ranks) <= 0.01 * m
