"""Every job with a reference SQL file matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from doorcount.plans.jobs import JOBS
from doorcount.plans.oracle import oracle_names, oracle_sql

NAMES = oracle_names()


def test_every_reference_sql_names_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, small, name):
    assert_same_rows(JOBS[name](spark, small), oracle_sql(name), small)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd_rows(spark, odd, name):
    # The odd tables hold NULL keys, repeated rows and variant door names.
    assert_same_rows(JOBS[name](spark, odd), oracle_sql(name), odd)
