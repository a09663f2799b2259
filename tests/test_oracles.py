"""Every job that has a SQL statement matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from ledgerspark import jobs
from ledgerspark.plans import sql
from tests.compare import assert_same, duck


import os

from tests.conftest import data_dir

# sf0.01 is the regular data set; "odd" is a small copy with NULLs, repeated
# rows and repeated keys in every table.
DATA_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATA_SETS)
def dataset(request):
    root = os.path.join(data_dir(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql(spark, dataset, name):
    root, con = dataset
    job = getattr(jobs, f"{name}_job")
    assert_same(job(spark, root), con, sql.statement(name))
