"""Verify that every query with an exact result matches its reference SQL definition."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.queries.catalog import all_queries
from creditloom.queries.definitions import sql_definitions
from tests.support import assert_same_rows, get_executed_plan, run_sql

QUERIES = all_queries()
DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def book_dir(request, data_root):
    book_name = request.config.getoption("--book", None)
    return data_root / book_name if book_name else request.getfixturevalue("rough_dir")


@pytest.mark.parametrize("name", [name for name in QUERIES if name in DEFINITIONS])
def test_query_matches_sql_definition(spark, book_dir, name):
    result_df = QUERIES[name](spark, str(book_dir))
    expected = run_sql(DEFINITIONS[name], book_dir)

    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(result_df, expected)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_executed_plan(result_df)
