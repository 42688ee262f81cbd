"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import pytest

from candlewick.catalog import queries
from candlewick.statements import has_statement, build_statement
from tests.helpers import assert_same_table, run_sql

QUERIES_WITH_STATEMENTS = [name for name in queries() if has_statement(name)]
CORE_QUERIES = [
    "ma_crossover",
    "concat_pages",
    "incremental_load",
    "backfill",
    "upsert_prices",
]


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_sql_on_edge_case_data(spark, awkward_folder, name):
    _compare(spark, awkward_folder, name)


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_query_matches_sql_on_sample_data(spark, sample_folder, name):
    _compare(spark, sample_folder, name)


def _compare(spark, folder, query_name):
    expected = run_sql(folder, build_statement(query_name))
    assert expected.num_rows > 0
    assert_same_table(queries()[query_name](spark, folder).toArrow(), expected)
