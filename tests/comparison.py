"""Compare Spark results against DuckDB reference queries on the same files."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Register each Parquet table in the directory as a DuckDB view and run the query."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        # A small relative offset moves exact ties off the rounding boundary.
        return (
            "NaN"
            if math.isnan(value)
            else float(f"{value * (1 + math.pi * 1e-12):.10g}")
        )
    return value.timestamp() if isinstance(value, datetime) else value


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Compare doubles to 10 significant digits."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, f"unexpected {extra}, missing {missing}"
