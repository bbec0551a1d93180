"""Every query with a DuckDB reference statement gives the same rows."""

import pytest

from medallion.plans import jobs, reference_sql
from tests.compare import assert_same, duckdb_over

NAMES = reference_sql.available()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, duck_sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck_sf001, reference_sql.statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, duck_odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck_odd, reference_sql.statement(name))
