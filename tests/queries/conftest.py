"""Fixture for running a named query against tables written by the test."""

import pytest

from feedwarden.queries import get_all_queries
from tests.support import collect_multiset, write_tables


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes input tables and returns a query runner for them."""

    def make_query_runner(**tables):
        input_dir = write_tables(tmp_path / "in", **tables)
        return lambda name, *columns, **options: collect_multiset(
            get_all_queries()[name](spark, input_dir, **options), *columns
        )

    return make_query_runner
