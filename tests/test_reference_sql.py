"""Every job that has reference SQL returns the same rows as DuckDB running it,
on the small tables and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from cohortlab.plans.sql import QUERIES
from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.jobs import JOBS

DIRS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DIRS)
def source(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, source, name):
    path, con = source
    assert_same(JOBS[name](spark, path), con, QUERIES[name])
