"""Aggregate the platform's run timeline, which arrives late and reports runs and tasks as hourly slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runaudit.functions.clock import micros_between, millis_between, micros_to_millis
from runaudit.functions.columns import first_matching_case, is_true, named
from runaudit.operators.ordered import running_max, with_preceding
from runaudit.operators.relational import lookup_join
from runaudit.operators.runs import SUCCESS
from runaudit.session import materialize

RUN_KEY = ["job_id", "run_id"]
TASK_KEY = [*RUN_KEY, "task_key"]


def _last_result() -> Column:
    return F.max(
        F.when(
            F.col("result_state").isNotNull(), F.struct("period_end", "result_state")
        )
    )


def _time_bounds() -> list[Column]:
    return named(start_time=F.min("period_start"), end_time=F.max("period_end"))


def rollup_runs(timeline: DataFrame) -> DataFrame:
    """Deduplicate the run-level slices and aggregate them into one row per run."""
    slices = timeline.filter(F.col("task_key").isNull()).drop("task_key").distinct()
    return slices.groupBy(*RUN_KEY).agg(
        *_time_bounds(),
        *named(
            slices=F.count("*"),
            attempts=F.count("result_state"),
            active_ms=F.sum(
                F.greatest(millis_between("period_start", "period_end"), F.lit(0))
            ),
            result_state=_last_result()["result_state"],
        ),
    )


def _partial_task_totals(timeline: DataFrame) -> DataFrame:
    """Compute task totals and the run start time per run partition (``part``, which is null for unsplit runs).

    Slices are sorted by task and start time. Each adds only the busy time after the latest preceding end, so
    overlapping attempts count once and gaps are excluded. Duplicate slices are adjacent in this order.
    """
    # The row ID is a tiebreaker, so even duplicates of a single slice can be split across partitions.
    task_slices = timeline.filter(F.col("task_key").isNotNull()).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    order_by = ["task_key", "period_start", "period_end", "result_state"]
    running_aggs = {
        "previous": running_max(F.struct(*order_by)),
        "furthest": running_max(F.struct("task_key", "period_end")),
    }
    windowed = with_preceding(
        materialize(task_slices),
        RUN_KEY,
        [*order_by, "row_id"],
        slice_column="part",
        **running_aggs,
    )

    covered_until = F.when(
        F.col("furthest.task_key") == F.col("task_key"), F.col("furthest.period_end")
    )
    non_overlapping_micros = micros_between(
        F.greatest("period_start", covered_until), "period_end"
    )
    is_duplicate = F.struct(*order_by).eqNullSafe(F.col("previous"))
    totals = windowed.groupBy(*RUN_KEY, "part", "task_key").agg(
        *_time_bounds(),
        *named(
            busy_micros=F.sum(F.greatest(non_overlapping_micros, F.lit(0))),
            attempts=F.count_if(F.isnotnull("result_state") & ~is_duplicate),
            last=_last_result(),
        ),
    )
    return totals.withColumn(
        "run_start", F.min("start_time").over(Window.partitionBy(*RUN_KEY, "part"))
    )


def _merge_partial_totals(totals: DataFrame) -> DataFrame:
    """Merge the partial totals of split runs. The number of split runs is bounded regardless of data size."""
    tasks = totals.groupBy(*TASK_KEY).agg(
        *named(
            start_time=F.min("start_time"),
            end_time=F.max("end_time"),
            busy_micros=F.sum("busy_micros"),
            attempts=F.sum("attempts"),
            last=F.max("last"),
        )
    )
    run_starts = totals.groupBy(*RUN_KEY).agg(F.min("run_start").alias("run_start"))
    return lookup_join(tasks, F.broadcast(run_starts), RUN_KEY)


def rollup_tasks(timeline: DataFrame) -> DataFrame:
    """Return one row per run and task with its start time, attempt count and busy time.

    Slices are shuffled once, by run. Only runs split across partitions, such as large ones, are shuffled again.
    """
    totals = materialize(_partial_task_totals(timeline))
    is_unsplit = F.isnull("part")
    tasks = (
        totals.filter(is_unsplit)
        .drop("part")
        .unionByName(_merge_partial_totals(totals.filter(~is_unsplit)))
    )
    return tasks.select(
        *TASK_KEY,
        "start_time",
        "end_time",
        *named(
            offset_ms=millis_between("run_start", "start_time"),
            busy_ms=micros_to_millis(F.col("busy_micros")),
            attempts="attempts",
            result_state="last.result_state",
        ),
    )


def task_runs(timeline: DataFrame) -> DataFrame:
    """Return one row per run and task with its end time, duration (first start to last end) and success flag."""
    tasks = timeline.filter(F.col("task_key").isNotNull()).groupBy(*TASK_KEY)
    spans = tasks.agg(
        *_time_bounds(),
        is_true(F.bool_or(F.col("result_state") == SUCCESS)).alias("succeeded"),
    )
    return spans.withColumn(
        "duration_ms", F.greatest(millis_between("start_time", "end_time"), F.lit(0))
    )


def merge_with_history(runs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Full outer join finished runs from the live feed and the history. Live values take precedence."""
    results = timeline.filter(
        F.col("task_key").isNull() & F.col("result_state").isNotNull()
    )
    history = results.groupBy(*RUN_KEY).agg(_last_result().alias("past"))
    joined = runs.select(*RUN_KEY, "end_time", "result_state").join(
        history, RUN_KEY, "full"
    )
    return joined.select(
        *RUN_KEY,
        *named(
            origin=first_matching_case(
                live=F.isnull("past"), history=F.isnull("end_time")
            ).otherwise("both"),
            end_time=F.coalesce("end_time", "past.period_end"),
            result_state=F.coalesce("result_state", "past.result_state"),
            results_differ=is_true(F.col("result_state") != F.col("past.result_state")),
        ),
    )
