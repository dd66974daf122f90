"""Jobs without reference SQL still run on tables full of odd rows."""

from __future__ import annotations

import pytest

from doorcount.plans.jobs import JOBS
from doorcount.plans.oracle import oracle_names

UNCHECKED = sorted(set(JOBS) - set(oracle_names()))


@pytest.mark.parametrize("name", UNCHECKED)
def test_runs_on_odd_rows(spark, odd, name):
    df = JOBS[name](spark, odd)
    rows = df.collect()
    assert rows, name
    assert len(df.columns) == len(set(df.columns))
