"""Check that each query with reference SQL exactly matches DuckDB's result for that SQL."""

import pytest

from sitewarden.queries.statements import list_sql_queries, build_sql
from tests.support import assert_same_rows, create_duckdb


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(data_dir, name, result):
    expected = create_duckdb(data_dir).execute(build_sql(name))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())
