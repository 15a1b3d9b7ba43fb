"""Per-job cursors: the high-water mark of runs that the watcher has processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import (
    DAY,
    EPOCH,
    timestamp_literal,
    to_micros,
    micros_between,
    millis_between,
    period_index,
)
from runaudit.functions.columns import first_matching_case, named, named_struct
from runaudit.operators.relational import lookup_join, union_all
from runaudit.operators.runs import finished_records, deduplicate_runs, run_sort_key


def get_active_job_ids(watched: DataFrame) -> DataFrame:
    """Return the IDs of watched jobs that are enabled and active."""
    return watched.filter(F.col("enabled") & (F.col("status") == "ACTIVE")).select(
        "job_id"
    )


def filter_to_active_jobs(df: DataFrame, watched: DataFrame) -> DataFrame:
    """Keep only rows that belong to active jobs."""
    return lookup_join(df, get_active_job_ids(watched), "job_id", "left_semi")


def stored_cursor() -> Column:
    """Build the cursor struct from a watcher state row, defaulting missing values to the epoch and run ID 0."""
    return named_struct(
        end_time=F.coalesce("last_end_time", timestamp_literal(EPOCH)),
        run_id=F.zeroifnull("last_run_id"),
    )


def cursor_state_columns(cursor: Column, checked_at: Column) -> list[Column]:
    """Return the columns that store a cursor in the watcher state table."""
    return named(
        job_id="job_id",
        last_end_time=cursor["end_time"],
        last_run_id=cursor["run_id"],
        last_checked_at=checked_at,
        status=F.lit("OK"),
    )


def get_active_cursors(watched: DataFrame, state: DataFrame) -> DataFrame:
    """Return the ``cursor`` of every active job."""
    return (
        get_active_job_ids(watched)
        .join(state, "job_id", "left")
        .select("job_id", stored_cursor().alias("cursor"))
    )


def find_new_runs(job_runs: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return finished runs strictly after their job's cursor. Deduplication runs last to process fewer rows."""
    is_after_cursor = run_sort_key() > F.col("cursor")
    return deduplicate_runs(
        lookup_join(
            finished_records(job_runs), cursors, "job_id", "left_semi", is_after_cursor
        )
    )


def advance(cursors: DataFrame, processed_runs: DataFrame, now: datetime) -> DataFrame:
    """Return state rows advanced over ``processed_runs``, with their count in ``new_runs``. Cursors never rewind."""
    progress = processed_runs.groupBy("job_id").agg(
        *named(furthest=F.max(run_sort_key()), new_runs=F.count("*"))
    )
    return cursors.join(progress, "job_id", "left").select(
        *cursor_state_columns(F.greatest("cursor", "furthest"), timestamp_literal(now)),
        F.zeroifnull("new_runs").alias("new_runs"),
    )


def _exclude_handled_runs(runs: DataFrame, *handled_dfs: DataFrame) -> DataFrame:
    handled_ids = union_all(
        df.select(F.col("source_run_id").alias("run_id")) for df in handled_dfs
    )
    return runs.join(handled_ids, "run_id", "left_anti")


def find_missed_runs(
    runs: DataFrame, cursors: DataFrame, requests: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return runs at or before the cursor that have no request or report, usually because they arrived late."""
    missed_runs = lookup_join(
        _exclude_handled_runs(runs, requests, reports),
        cursors,
        "job_id",
        "inner",
        run_sort_key() <= F.col("cursor"),
    )
    return missed_runs.select(
        "run_id",
        "job_id",
        "end_time",
        millis_between("end_time", "cursor.end_time").alias("behind_ms"),
        millis_between("end_time", "listed_at").alias("listing_delay_ms"),
    )


def _flag_requested_within_day(
    runs: DataFrame, backfill_requests: DataFrame
) -> DataFrame:
    """Add ``asked_soon``: whether a backfill was requested for the job 0 to 24 hours after the run ended.

    Such a request falls on the run's end date or the next day, so only the last request of the same day
    and the first of the next day need checking. This limits the join to one match per run.
    """
    request_days = backfill_requests.select(
        "job_id",
        "received_at",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("days_after"),
    )
    is_next_day = F.col("days_after") == 1
    daily_bounds = request_days.groupBy(
        "job_id", (period_index("received_at", DAY) - F.col("days_after")).alias("day")
    ).agg(
        F.max(F.when(~is_next_day, F.col("received_at"))).alias("last_that_day"),
        F.min(F.when(is_next_day, F.col("received_at"))).alias("first_next_day"),
    )
    joined = lookup_join(
        runs.withColumn("day", period_index("end_time", DAY)),
        daily_bounds,
        ["job_id", "day"],
    )
    requested_same_day = F.col("last_that_day") >= F.col("end_time")
    return joined.withColumn(
        "asked_soon",
        requested_same_day
        | (micros_between("end_time", "first_next_day") <= to_micros(DAY)),
    )


def find_backfill_runs(
    runs: DataFrame, console: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the unrequested runs to analyse after a job is re-enabled, each with a ``reason``.

    Runs from before the activation are included only if a backfill request specifies their ID or covers
    them as part of the job's last 24 hours.
    """
    kind = F.col("kind")
    activation_requests = console.filter(
        (kind == "register") | ((kind == "update") & F.col("enabled"))
    )
    activations = activation_requests.groupBy("job_id").agg(
        F.max("received_at").alias("activated_at")
    )
    backfill_requests = console.filter(kind == "backfill")
    requested_by_id = backfill_requests.select(
        "job_id", F.col("source_run_id").alias("run_id"), F.lit(True).alias("named")
    ).distinct()

    candidates = lookup_join(
        _exclude_handled_runs(runs, requests), activations, "job_id", "inner"
    )
    candidates = _flag_requested_within_day(
        candidates, backfill_requests.filter(F.isnull("source_run_id"))
    )
    reason = first_matching_case(
        after_activation=F.col("end_time") > F.col("activated_at"),
        named=F.col("named"),
        last_24h=F.col("asked_soon"),
    )
    classified_runs = candidates.join(
        requested_by_id, ["job_id", "run_id"], "left"
    ).withColumn("reason", reason)
    return classified_runs.filter(F.isnotnull("reason")).select(
        "run_id", "job_id", "activated_at", "reason"
    )
