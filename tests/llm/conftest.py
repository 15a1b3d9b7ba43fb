"""Fixtures for building small corpora and reading sample documents as tuples."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "version blob spans removed cut tails keep n_hit item_ids n_lines dropped_lines hash line node row group seeds "
    "noted_doc_id noted_version original digest rank label score words token_ids"
).split()


@pytest.fixture(scope="session")
def docs_of(spark) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for multi-partition (doc_id, text) DataFrames with extra columns to test name collisions."""

    def build_docs(rows: Iterable[tuple]) -> DataFrame:
        docs_df = spark.createDataFrame(
            list(rows), "doc_id long, text string"
        ).coalesce(3)
        return docs_df.withColumns(
            {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
        )

    return build_docs


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> Callable[..., list[tuple]]:
    """Return a function that reads the selected columns of a sample table as row tuples."""

    def read_rows(table: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows
