"""Tests that each query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

import pytest

from runaudit.plans import sql
from runaudit.plans.catalog import queries
from tests.comparison import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", sql.list_query_names())
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, side_by_side, name, tables
):
    def assert_matches_sql(name: str, tables: str) -> None:
        data_dir = sample_dir if tables == "sample" else awkward_dir
        expected = run_duckdb_query(data_dir, sql.load_statement(name))
        assert expected.num_rows > 0
        assert_same_rows(queries()[name](spark, data_dir), expected)

    side_by_side(assert_matches_sql)
