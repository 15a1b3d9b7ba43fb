"""Joins and top-k selections that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runaudit.functions.columns import named_struct

MAX_LIST_LENGTH = 100
HOT_KEYS_PER_PARTITION = 8
MAX_HOT_KEYS = 50_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per join key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits the
    skewed partitions of ``df``, but only if the join does not share its shuffles with an adjacent
    aggregation or join. Null-safe equality ensures this, because Spark then partitions by derived
    expressions instead of the raw keys. As a side effect, null keys match each other.
    """
    key_aliases = {
        key: f"_their_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark broadcasts based on compressed size, a poor estimate for decoded text."""
    return df.hint("merge")


def with_membership_flag(
    df: DataFrame, members: DataFrame, on: str | Sequence[str], flag_name: str
) -> DataFrame:
    """Flag the rows whose key appears in ``members``, which must have unique keys."""
    flagged_keys = members.select(on).withColumn(flag_name, F.lit(True))
    return lookup_join(df, flagged_keys, on).fillna({flag_name: False})


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into hot-key rows and the remainder, where each key fills only a fraction of a partition.

    A key outside the ``num_hot_keys`` most frequent has less than ``1 / num_hot_keys`` of the rows.
    ``num_hot_keys`` scales with the shuffle partition count up to a fixed cap, so the keys can be broadcast
    regardless of input size. The input is scanned three times.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_hot_keys = min(HOT_KEYS_PER_PARTITION * num_partitions, MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        df.groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(num_hot_keys)
        .select(key)
    )
    return lookup_join(df, hot_keys, key, "left_semi"), lookup_join(
        df, hot_keys, key, "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in the column named by ``rank``, if given.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``limit`` rows per task.
    """
    rank_col = rank or "_rank"
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit).drop("_rank")


def clamp_limit(limit: int) -> int:
    """Clamp a row limit requested by the console to between 1 and 100."""
    return min(max(limit, 1), MAX_LIST_LENGTH)


def top_n(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top rows by descending ``order_by``, up to the clamped ``limit``, with a 1-based ``position``."""
    top_rows = df.orderBy(*map(F.desc, order_by)).limit(clamp_limit(limit))
    entries = F.collect_list(
        named_struct(order=F.struct(*order_by), row=F.struct(*df.columns))
    )
    ranked = top_rows.agg(F.sort_array(entries, asc=False).alias("entries")).select(
        F.posexplode("entries")
    )
    return ranked.select((F.col("pos") + 1).alias("position"), "col.row.*")


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a predicate below ``withColumn`` by inlining the column's expression at every
    reference. A generator blocks this pushdown.
    """
    return df.select("*", F.inline(F.array(named_struct(**columns))))
