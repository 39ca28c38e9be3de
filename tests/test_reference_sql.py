"""Each query with reference SQL returns what the SQL returns, on two scales and the odd tables."""

from __future__ import annotations

import pytest

from ingot import jobs
from ingot.plans.sql import reference_sql
from tests.conftest import assert_same_rows, run_duckdb, to_pandas

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    expected = run_duckdb(reference_sql()[name], tables)
    actual = to_pandas(getattr(jobs, name)(spark, tables))
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
