"""MERGE, UPDATE and DELETE semantics as DataFrame transformations. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.operators.relational import lookup_join


def replace_by_key(
    target: DataFrame,
    source: DataFrame,
    delete_keys: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Delete all target rows matching ``delete_keys``, even those with no replacement, then append ``source``."""
    return lookup_join(
        target, delete_keys.select(*key_columns), key_columns, "left_anti"
    ).unionByName(source)


def upsert(
    target: DataFrame, source: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Insert ``source`` rows into the target, replacing existing rows with the same key."""
    return replace_by_key(target, source, source, key_columns)


def find_new_rows(
    target: DataFrame, source: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target. For a small source, the target is scanned but not shuffled."""
    return lookup_join(
        source,
        lookup_join(
            target, source.select(*key_columns), key_columns, "left_semi"
        ).select(*key_columns),
        key_columns,
        "left_anti",
    )


def apply_partial_upsert(
    target: DataFrame,
    source: DataFrame,
    key_columns: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return the source rows to upsert. Rows matching the target overwrite only ``update_columns``, even with nulls."""
    preserved_columns = [
        name for name in target.columns if name not in (*key_columns, *update_columns)
    ]
    is_new = F.col("_stored").isNull()
    merged_columns = {
        name: F.when(is_new, F.col(name)).otherwise(F.col("_stored")[name])
        for name in preserved_columns
    }
    return (
        lookup_join(
            source,
            target.select(*key_columns, F.struct(*preserved_columns).alias("_stored")),
            key_columns,
        )
        .withColumns(merged_columns)
        .drop("_stored")
    )


def update_matched_rows(
    target: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the target rows that match ``updates`` by key, with the updated column values applied."""
    return lookup_join(
        target.drop(*(name for name in updates.columns if name not in key_columns)),
        updates,
        key_columns,
        "inner",
    )
