"""Every catalog job against its reference SQL, on the small and on the odd tables."""

import os

import pytest

from starcatalog import jobs
from starcatalog.plans.catalog_sql import catalog_sql
from tests.compare import assert_same_rows, duck_over
from tests.conftest import data_dir

SQL = catalog_sql("2025-01-01")
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_dir(), request.param)
    if not os.path.exists(os.path.join(path, "catalog_rows.parquet")):
        alt = os.path.join(os.path.dirname(data_dir()), request.param)
        path = alt if os.path.exists(alt) else path
    return path


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, folder, name):
    con = duck_over(folder, ["catalog_rows"])
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, con, SQL[name])
