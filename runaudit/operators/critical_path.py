"""Compute each run's critical path: the longest chain of dependent tasks, a lower bound on the run's duration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import bind_once, named, named_struct
from runaudit.operators.relational import lookup_join
from runaudit.operators.timeline import RUN_KEY, task_runs


def _tasks_with_dependencies(tasks: Column) -> Column:
    """Deduplicate a job's tasks by key, merging their dependencies into ``needs`` and dropping unknown ones."""

    def merge_dependencies(keys: Column) -> Column:
        def build_entry(key: Column) -> Column:
            matching_tasks = F.filter(
                tasks,
                lambda task: (task["task_key"] == key) & task["depends_on"].isNotNull(),
            )
            return named_struct(
                task_key=key,
                needs=F.array_intersect(F.flatten(matching_tasks["depends_on"]), keys),
            )

        return F.transform(keys, build_entry)

    return bind_once(F.array_distinct(tasks["task_key"]), merge_dependencies)


def _topological_sort(entries: Column) -> Column:
    """Return the tasks in topological order, with dependency indices in ``after``, or null if there is a cycle."""

    def append_ready_tasks(sorted_keys: Column, _: Column) -> Column:
        def is_ready(entry: Column) -> Column:
            dependencies_met = F.forall(
                entry["needs"], lambda key: F.array_contains(sorted_keys, key)
            )
            return ~F.array_contains(sorted_keys, entry["task_key"]) & dependencies_met

        extended_keys = F.concat(sorted_keys, F.filter(entries, is_ready)["task_key"])
        return F.when(F.size(sorted_keys) < F.size(entries), extended_keys).otherwise(
            sorted_keys
        )

    def build_steps(sorted_keys: Column) -> Column:
        def index_of(key: Column) -> Column:
            return F.array_position(sorted_keys, key).cast("int") - 1

        def build_step(entry: Column) -> Column:
            key = entry["task_key"]
            return named_struct(
                place=index_of(key),
                task_key=key,
                after=F.transform(entry["needs"], index_of),
            )

        return F.when(
            F.size(sorted_keys) == F.size(entries),
            F.sort_array(F.transform(entries, build_step)),
        )

    return F.aggregate(
        entries, F.array().cast("array<string>"), append_ready_tasks, build_steps
    )


def critical_paths(timeline: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the total task duration and critical path duration of each run.

    Tasks are topologically sorted once per job. Each run is then evaluated in that order within a single row, which
    holds one duration per task in the job's catalog entry, regardless of how many timeline slices the run has.
    """
    valid_tasks = F.filter("tasks", lambda task: task["task_key"].isNotNull())
    jobs = catalog.select("job_id", valid_tasks.alias("tasks")).filter(
        F.size("tasks") > 0
    )
    task_keys = F.array_distinct("tasks.task_key")
    steps = bind_once(_tasks_with_dependencies(F.col("tasks")), _topological_sort)
    job_plans = jobs.select("job_id", *named(steps=steps, task_count=F.size(task_keys)))

    catalog_tasks = jobs.select("job_id", F.explode(task_keys).alias("task_key"))
    matched_task_runs = lookup_join(
        task_runs(timeline), catalog_tasks, ["job_id", "task_key"], "left_semi"
    )
    durations = matched_task_runs.groupBy(*RUN_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("task_key", "duration_ms"))).alias(
            "weights"
        ),
        F.sum("duration_ms").alias("total_ms"),
    )
    runs = lookup_join(
        timeline.select(*RUN_KEY).distinct().join(durations, RUN_KEY, "left"),
        job_plans,
        "job_id",
        "inner",
    )

    def append_finish_time(finish_times: Column, step: Column) -> Column:
        earliest_start = F.array_max(
            F.transform(step["after"], lambda index: F.get(finish_times, index))
        )
        duration = F.try_element_at(F.col("weights"), step["task_key"])
        return F.concat(
            finish_times,
            F.array(
                F.coalesce(earliest_start, F.lit(0)) + F.coalesce(duration, F.lit(0))
            ),
        )

    critical_ms = F.aggregate(
        "steps", F.array().cast("array<bigint>"), append_finish_time, F.array_max
    )
    return runs.select(
        *RUN_KEY,
        *named(
            tasks="task_count",
            total_ms=F.zeroifnull("total_ms"),
            critical_ms=critical_ms,
        ),
    )
