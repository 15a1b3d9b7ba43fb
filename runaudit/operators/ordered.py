"""Skew-resistant window calculations over the ordered rows of each key.

A window partitioned by job sends all runs of the busiest job to a single task. To avoid that, a fixed
number of rows are sampled by hash as range boundaries, which split each key into slices in proportion to
its share of the table, regardless of its value distribution. Windows run within each slice. Aggregates of
preceding slices are joined in from a summary table, which has at most two rows per boundary and can
therefore be broadcast.

Results are identical to those of a regular window. ``order`` is ascending and must be unique within each
key. The input is scanned three times, so checkpoint it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runaudit.functions.columns import last_items, named
from runaudit.functions.text import as_column
from runaudit.operators.relational import lookup_join, top_per_key, union_all
from runaudit.session import materialize

BOUNDARIES_PER_PARTITION = 8
MAX_BOUNDARIES = 4095

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate, defined by a window function, a per-slice aggregate and a merge of partial results."""

    value: Column
    over_window: Callable[[Column], Column]
    per_slice: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding values, or 0 if there are none."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        F.sum,
        lambda prefix, local: F.zeroifnull(prefix) + F.zeroifnull(local),
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the maximum of the preceding values, or null if there are none."""
    return RunningAggregate(as_column(value), F.max, F.max, F.greatest)


def last_non_null(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the last preceding non-null value."""
    return RunningAggregate(
        as_column(value),
        lambda column: F.last(column, ignorenulls=True),
        lambda column: F.max_by(column, F.when(column.isNotNull(), F.col("_place"))),
        lambda prefix, local: F.coalesce(local, prefix),
    )


def _sample_range_boundaries(
    rows: DataFrame, keys: list[str], sort_key: Column, num_boundaries: int
) -> DataFrame:
    """Return the sort keys of the ``num_boundaries`` rows with the smallest hashes overall, as a sorted array per key.

    The hash covers the whole row, so this pass reads the same columns as the others and reuses any
    upstream shuffle.
    """
    hashed = rows.select(
        F.xxhash64(*rows.columns).alias("_draw"), *keys, sort_key.alias("_place")
    )
    sample = hashed.orderBy(*hashed.columns).limit(num_boundaries)
    return sample.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_place")).alias("_cuts")
    )


class _RangeBuckets:
    """The rows of each key, range-partitioned into slices of similar size. ``_slice`` is null for unsplit keys."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Order):
        order_columns = [f"_order_{index}" for index in range(len(order))]
        # Sort by the original column where possible to keep its copy out of the shuffle.
        self.order = [
            column if isinstance(column, str) else alias
            for column, alias in zip(order, order_columns)
        ]
        self.keys = list(keys) or ["_everything"]
        self.partition = [*self.keys, "_slice"]
        rows = rows.withColumns(dict(zip(order_columns, map(as_column, order))))
        if not keys:
            # Always 0. A literal would be constant-folded, turning the joins below into nested loop joins.
            rows = rows.withColumn(
                "_everything", F.pmod(F.hash(self.order[0]), F.lit(1))
            )

        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_boundaries = min(
            BOUNDARIES_PER_PARTITION * num_partitions - 1, MAX_BOUNDARIES
        )
        sort_key = F.struct(*order_columns)
        boundaries = F.broadcast(
            _sample_range_boundaries(rows, self.keys, sort_key, num_boundaries)
        )

        # Binary search for the number of boundaries at or before each row, unrolled to stay within codegen.
        # Each extra reference to the previous step would multiply the optimizer's work at every step.
        bucketed = lookup_join(rows, boundaries, self.keys).withColumn(
            "_slice", F.when(F.isnotnull("_cuts"), 0)
        )
        for stride in (
            1 << bit for bit in reversed(range(num_boundaries.bit_length()))
        ):
            boundary_reached = f"get(_cuts, _slice + {stride - 1}) <= struct({', '.join(order_columns)})"
            bucketed = bucketed.withColumn(
                "_slice", F.expr(f"_slice + if({boundary_reached}, {stride}, 0)")
            )
        self.rows = bucketed.drop("_cuts")
        self.of_cut_keys = (
            bucketed.filter(F.col("_cuts").isNotNull())
            .withColumn("_place", sort_key)
            .drop("_cuts")
        )

    def earlier_rows(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.partition)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def carry_into(self, rows: DataFrame, slice_prefixes: DataFrame) -> DataFrame:
        return lookup_join(rows, F.broadcast(slice_prefixes), self.partition)


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    slice_column: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over all strictly preceding rows with the same key.

    If ``slice_column`` is given, it holds the slice index for keys that were split (at most ``MAX_BOUNDARIES`` of them)
    and is null for all other keys. Grouping the result by the keys and that column needs no additional shuffle.
    """
    buckets = _RangeBuckets(rows, keys, order)
    slice_aggs = []
    prefix_aggs = []
    local_aggs = []
    output_columns = []
    for name, agg in aggregates.items():
        slice_aggs.append(agg.per_slice(agg.value).alias(f"_{name}"))
        prefix_aggs.append(
            agg.over_window(F.col(f"_{name}"))
            .over(buckets.earlier_slices())
            .alias(f"_far_{name}")
        )
        local_aggs.append(
            agg.over_window(agg.value)
            .over(buckets.earlier_rows())
            .alias(f"_near_{name}")
        )
        output_columns.append(
            agg.merge(F.col(f"_far_{name}"), F.col(f"_near_{name}")).alias(name)
        )
    if slice_column:
        output_columns.append(F.col("_slice").alias(slice_column))
    slice_prefixes = (
        buckets.of_cut_keys.groupBy(*buckets.partition)
        .agg(*slice_aggs)
        .select(*buckets.partition, *prefix_aggs)
    )
    # Shuffle and sort explicitly. Otherwise the window would compute the aggregate inputs first and shuffle them too.
    sorted_rows = buckets.rows.repartition(*buckets.partition).sortWithinPartitions(
        *buckets.partition, *buckets.order
    )
    return buckets.carry_into(
        sorted_rows.select("*", *local_aggs), slice_prefixes
    ).select(*rows.columns, *output_columns)


def with_preceding_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    count: int,
    name: str,
) -> DataFrame:
    """Add an array of the last ``count`` non-null values that strictly precede each row."""
    buckets = _RangeBuckets(rows.withColumn("_value", value), keys, order)
    has_value = F.col("_value").isNotNull()

    # Sort nulls last instead of filtering them out, so an all-null slice still receives the preceding slices' values.
    tail_rows = top_per_key(
        buckets.of_cut_keys,
        buckets.partition,
        [has_value.desc(), *map(F.desc, buckets.order)],
        count,
    )
    tail_values = F.sort_array(
        F.collect_list(F.when(has_value, F.struct("_place", "_value")))
    )["_value"]
    prefix_values = last_items(
        F.flatten(F.collect_list("_tail").over(buckets.earlier_slices())), count
    )
    slice_prefixes = (
        tail_rows.groupBy(*buckets.partition)
        .agg(tail_values.alias("_tail"))
        .select(*buckets.partition, prefix_values.alias("_far"))
    )

    # Sort the non-null values together so that a fixed-size frame holds the last ``count`` of them.
    trailing_window = (
        Window.partitionBy(*buckets.partition)
        .orderBy(has_value, *buckets.order)
        .rowsBetween(1 - count, 0)
    )
    with_trailing = buckets.rows.withColumn(
        "_own", F.when(has_value, F.collect_list("_value").over(trailing_window))
    )
    with_local = with_trailing.withColumn(
        "_near", F.last("_own", ignorenulls=True).over(buckets.earlier_rows())
    )
    merged_values = F.concat(
        F.coalesce("_far", F.array()), F.coalesce("_near", F.array())
    )
    return buckets.carry_into(with_local, slice_prefixes).select(
        *rows.columns, last_items(merged_values, count).alias(name)
    )


def with_row_number(
    rows: DataFrame, order: Order, keys: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per key or across the whole table."""
    counted = with_preceding(rows, keys, order, **{name: total(F.lit(1))})
    return counted.withColumn(name, F.col(name) + 1)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    *,
    inclusive: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the events with the same key, as of each row's timestamp.

    ``row_order`` and ``event_order`` each name a time column and a tiebreaker ID column. Events with the
    same timestamp as the row are included if ``inclusive`` is set.
    """

    def build_timeline_columns(
        time_column: str, tiebreaker: str, is_row: bool
    ) -> list[Column]:
        return named(
            _time=time_column,
            _later=F.lit(is_row == inclusive),
            _tie=tiebreaker,
            _is_row=F.lit(is_row),
        )

    event_values = {f"_event_{name}": agg.value for name, agg in aggregates.items()}
    timeline = union_all(
        [
            rows.select("*", *build_timeline_columns(*row_order, is_row=True)),
            events.select(
                *keys,
                *build_timeline_columns(*event_order, is_row=False),
                *named(**event_values),
            ),
        ]
    )
    event_aggregates = {
        name: replace(agg, value=F.col(f"_event_{name}"))
        for name, agg in aggregates.items()
    }
    aggregated = with_preceding(
        timeline, keys, ["_time", "_later", "_tie"], **event_aggregates
    )
    return aggregated.filter("_is_row").select(*rows.columns, *aggregates)


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: Column | str, **fractions: float
) -> DataFrame:
    """Compute linearly interpolated percentiles of each key's non-null values, one column per fraction.

    This avoids Spark's built-in ``percentile``, which holds all distinct values of a key in one task's memory.
    """
    values = rows.select(*keys, as_column(value).alias("value")).filter(
        F.col("value").isNotNull()
    )
    histogram = materialize(values.groupBy(*keys, "value").count())
    ranked = with_preceding(histogram, keys, ["value"], below=total("count"))
    with_totals = lookup_join(
        ranked,
        histogram.groupBy(*keys).agg(F.sum("count").alias("size")),
        keys,
        "inner",
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, F.col("value"))).cast("double")

    def interpolate_percentile(fraction: float) -> Column:
        rank = (F.col("size") - 1) * fraction
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (F.max(rank) % 1)

    return with_totals.groupBy(*keys).agg(
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
