"""Tests that every query expressible in SQL matches its reference SQL statement."""

import pytest

from tagtide import queries, sql
from tests.helpers import assert_matches_statement


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, odd_dir, name):
    assert_matches_statement(getattr(queries, name)(spark, odd_dir), name, odd_dir)
