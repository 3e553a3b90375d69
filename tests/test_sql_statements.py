"""Tests that each query with a plain SQL equivalent returns the same rows as that statement."""

import pytest

from slotcast.plans import sql
from slotcast.plans.catalog import QUERIES
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if sql.has_statement(name)])
def test_query_matches_sql_statement(spark, data_dir, name):
    expected = run_sql(sql.build_statement(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
