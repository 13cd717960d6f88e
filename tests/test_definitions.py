"""Check that each query with a SQL definition exactly matches DuckDB's result for that SQL."""

import pytest

from stockflow.queries.catalog import QUERIES
from stockflow.queries.definitions import FOLDER, definition
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if (FOLDER / f"{name}.sql").exists()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, any_folder, name):
    assert_matches_sql(QUERIES[name](spark, any_folder), definition(name), any_folder)
