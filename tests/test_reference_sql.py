"""Every job with reference SQL matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from fleetgraph import jobs
from fleetgraph.plans.reference_sql import reference_sql
from tests.compare import duck, matches, rows_of_duck, rows_of_spark

SQL = reference_sql()


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, con, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    cols, expected = rows_of_duck(con, SQL[name])
    assert df.columns == cols
    ok, detail = matches(name, rows_of_spark(df), expected)
    assert ok, detail
