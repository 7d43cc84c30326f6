"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.compare import assert_same_table, run_sql
from voltwarden.queries.catalog import all_queries, get_query_sql

WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_query_sql(query)
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_sample_data(spark, small_dir, query):
    assert_same_table(query(spark, small_dir), run_sql(get_query_sql(query), small_dir))


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_sliced_edge_case_data(spark, awkward_dir, finely_sliced, query):
    expected = run_sql(get_query_sql(query), awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(query(spark, awkward_dir), expected)
