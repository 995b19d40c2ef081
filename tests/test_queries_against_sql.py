"""Test that each query with a reference SQL statement matches DuckDB's result for that SQL."""

import inspect

from tallyglot.plans.catalog import all_queries
from tests.support.frames import assert_matches_sql
from tests.support.queries import parametrize_query_runs

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@parametrize_query_runs(*SQL_STATEMENTS)
def test_query_matches_reference_sql(run, empty_dir):
    assert run.rows or run.data_dir == empty_dir
    assert_matches_sql(run.schema, run.rows, SQL_STATEMENTS[run.name], run.data_dir)
