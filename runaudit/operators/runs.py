"""Normalize the job platform's run records into finished runs and analyze each job's run history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import timestamp_literal, millis_between, utc_date
from runaudit.functions.columns import named, compact_array, named_struct
from runaudit.operators.ordered import exact_percentiles, last_non_null, with_preceding
from runaudit.operators.relational import lookup_join, top_per_key

# Terminal life cycle states, and the only result state that counts as a success.
FINISHED_STATES = ("TERMINATED", "INTERNAL_ERROR", "SKIPPED")
SUCCESS = "SUCCESS"

RUN_ORDER = ("end_time", "run_id")


def run_sort_key() -> Column:
    """Return a struct that sorts runs by end time, then run id."""
    return F.struct(*RUN_ORDER)


def extract_scenario(parameters: Column | str) -> Column:
    """Return the value of the last ``scenario`` parameter, even if null, or ``unknown`` if there is none."""
    last_match = F.try_element_at(
        F.filter(parameters, lambda entry: entry["name"] == "scenario"), F.lit(-1)
    )
    return F.when(last_match.isNull(), "unknown").otherwise(last_match["value"])


def source_tasks(tasks: Column | str) -> Column:
    """Return the key and path of each task that references a source file, preserving order."""
    with_path = F.filter(tasks, lambda task: task["source_path"] != "")
    return F.transform(
        with_path,
        lambda task: named_struct(
            task_key=task["task_key"], source_path=task["source_path"]
        ),
    )


def is_finished() -> Column:
    """Return whether a run record is in a terminal state."""
    return F.col("life_cycle_state").isin(*FINISHED_STATES)


def _succeeded() -> Column:
    return F.col("result_state").eqNullSafe(SUCCESS)


def finished_records(job_runs: DataFrame) -> DataFrame:
    """Normalize finished run records without deduplicating them.

    A missing end time defaults to the epoch, and a missing result to UNKNOWN.
    """
    end_ms = F.zeroifnull("end_ms")
    end_time = F.timestamp_millis(end_ms)
    run_sources = F.when(F.exists("tasks", F.isnotnull), source_tasks("tasks"))
    runs = job_runs.filter(is_finished()).withColumns(
        {
            "end_time": end_time,
            "end_date": utc_date(end_time),
            "duration_ms": F.greatest(end_ms - F.zeroifnull("start_ms"), F.lit(0)),
            "succeeded": _succeeded(),
            "result_state": F.coalesce("result_state", F.lit("UNKNOWN")),
            "scenario": extract_scenario("parameters"),
            "own_sources": run_sources,
            "has_own_sources": F.array_size(run_sources) > 0,
        }
    )
    return runs.drop("life_cycle_state", "parameters", "tasks")


def deduplicate_runs(records: DataFrame) -> DataFrame:
    """Drop duplicates caused by overlapping run listings. Only the columns used downstream are shuffled."""
    return records.dropDuplicates(["run_id"])


def finished_runs(job_runs: DataFrame) -> DataFrame:
    """Return finished runs, deduplicated by run id."""
    return deduplicate_runs(finished_records(job_runs))


def successful_runs(job_runs: DataFrame) -> DataFrame:
    """Return finished runs whose result is SUCCESS."""
    return finished_runs(job_runs.filter(_succeeded()))


def unsuccessful_runs(job_runs: DataFrame) -> DataFrame:
    """Return finished runs whose result is missing or is not SUCCESS."""
    return finished_runs(job_runs.filter(~_succeeded()))


def with_sources(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each run's ``sources`` and ``has_sources``. A run with no tasks falls back to its job's tasks."""
    tasks = source_tasks("tasks")
    job_sources = catalog.select(
        "job_id", *named(job_sources=tasks, has_job_sources=F.array_size(tasks) > 0)
    )
    resolved = lookup_join(runs, job_sources, "job_id").withColumns(
        {
            "sources": compact_array(F.coalesce("own_sources", "job_sources")),
            "has_sources": F.coalesce(
                "has_own_sources", "has_job_sources", F.lit(False)
            ),
        }
    )
    return resolved.drop(
        "own_sources", "has_own_sources", "job_sources", "has_job_sources"
    )


def get_recent_runs(runs: DataFrame, limit: int = 25) -> DataFrame:
    """Return each job's latest ``limit`` runs, numbered oldest first in ``seq``."""
    recent_runs = top_per_key(
        runs, ["job_id"], [F.desc(name) for name in RUN_ORDER], limit
    )
    return top_per_key(
        recent_runs, ["job_id"], [F.asc(name) for name in RUN_ORDER], limit, rank="seq"
    )


def find_failure_incidents(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive unsuccessful runs of a job, with its time to recovery.

    An incident's failed runs and the success that ends it share the same preceding successful run, so that
    run's id serves as the grouping key.
    """
    is_failed = ~F.col("succeeded")
    dated_runs = runs.filter(F.col("end_ms") > 0).select(
        "job_id", *RUN_ORDER, "succeeded"
    )
    keyed_runs = with_preceding(
        dated_runs,
        ["job_id"],
        RUN_ORDER,
        after_success=last_non_null(F.when(~is_failed, F.col("run_id"))),
    )
    streaks = keyed_runs.groupBy("job_id", "after_success").agg(
        *named(
            first=F.min(F.when(is_failed, run_sort_key())),
            last=F.max(F.when(is_failed, run_sort_key())),
            failed_runs=F.count_if(is_failed),
            recovered_at=F.max(F.when(~is_failed, F.col("end_time"))),
        )
    )
    return streaks.filter(F.col("failed_runs") > 0).select(
        "job_id",
        *named(
            first_run_id="first.run_id",
            last_run_id="last.run_id",
            failed_runs="failed_runs",
            started_at="first.end_time",
            recovered_at="recovered_at",
            recovery_ms=millis_between("first.end_time", "recovered_at"),
        ),
    )


def find_inactive_jobs(
    runs: DataFrame, now: datetime, tolerance: float = 3.0, min_gaps: int = 5
) -> DataFrame:
    """Return jobs that have not finished a run for more than ``tolerance`` times their median gap between runs."""
    dated_runs = runs.filter(F.col("end_ms") > 0).select("job_id", *RUN_ORDER)
    lagged = with_preceding(
        dated_runs, ["job_id"], RUN_ORDER, previous_end=last_non_null("end_time")
    )
    median_gaps = exact_percentiles(
        lagged, ["job_id"], millis_between("previous_end", "end_time"), usual_gap_ms=0.5
    )
    jobs = dated_runs.groupBy("job_id").agg(
        *named(runs=F.count("*"), last_end=F.max("end_time"))
    )
    idle_times = jobs.filter(F.col("runs") > min_gaps).withColumn(
        "silent_ms", millis_between("last_end", timestamp_literal(now))
    )
    return idle_times.join(median_gaps, "job_id").filter(
        F.col("silent_ms") > tolerance * F.col("usual_gap_ms")
    )
