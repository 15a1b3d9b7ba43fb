"""Alerts from the run feed: execution time anomalies, failure bursts and overdue reviews."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runaudit.functions.clock import (
    to_micros,
    micros_between,
    millis_between,
    period_index,
    utc_date,
)
from runaudit.functions.columns import is_true, named
from runaudit.operators import durations
from runaudit.operators.cursors import filter_to_active_jobs
from runaudit.operators.durations import DEFAULT_RULE, BaselineRule
from runaudit.operators.relational import lookup_join, top_per_key, union_all
from runaudit.operators.runs import (
    RUN_ORDER,
    finished_runs,
    is_finished,
    unsuccessful_runs,
)
from runaudit.session import Stage, run_concurrently
from runaudit.sources.store import Store
from runaudit.sources.tables import BY_JOB, DAY, END_DATE, WATCHED_JOBS, Table
from runaudit.streaming.runner import for_each_batch

BY_RUN_ID = ("run_id",)
ARRIVAL_ORDER = ("listed_at", *RUN_ORDER)

TIMED_RUNS = Table(
    "timed_runs",
    "run_id bigint, job_id bigint, listed_at timestamp, end_time timestamp, execution_ms bigint, succeeded boolean",
    BY_RUN_ID,
    END_DATE,
)
RECENT_RUNS = Table(
    "recent_timed_runs", f"{TIMED_RUNS.ddl}, in_open_poll boolean", BY_JOB
)
DURATION_ALERTS = Table(
    "duration_alerts",
    "run_id bigint, job_id bigint, execution_ms bigint, median_ms double, mad_ms double, z_score double",
    BY_RUN_ID,
    END_DATE,
)
FAILED_RUNS = Table(
    "failed_runs",
    "run_id bigint, job_id bigint, end_time timestamp",
    BY_RUN_ID,
    END_DATE,
)
FAILURE_BURSTS = Table(
    "failure_bursts",
    "job_id bigint, first_end timestamp, last_end timestamp, failed_runs bigint",
    BY_JOB,
)
ANSWERED_CALLS = Table(
    "answered_calls",
    "run_id bigint, call_id bigint, invoked_at timestamp",
    BY_RUN_ID,
    DAY,
)
REVIEW_DELAYS = Table(
    "review_delays",
    "run_id bigint, job_id bigint, listed_at timestamp, call_id bigint, delay_ms bigint, overdue boolean",
    BY_RUN_ID,
    DAY,
)


def _prune_run_history(runs: DataFrame, rule: BaselineRule) -> DataFrame:
    """Keep the runs from each job's latest poll, plus enough earlier successful runs to compute a baseline."""
    latest_polls = runs.groupBy("job_id").agg(F.max("listed_at").alias("newest_poll"))
    flagged_runs = lookup_join(runs, latest_polls, "job_id").withColumn(
        "in_open_poll", F.col("listed_at") == F.col("newest_poll")
    )
    prior_successes = flagged_runs.filter(F.col("succeeded") & ~F.col("in_open_poll"))
    history = top_per_key(
        prior_successes,
        ["job_id"],
        [F.desc(name) for name in ARRIVAL_ORDER],
        rule.baseline_runs,
    )
    return flagged_runs.filter("in_open_poll").unionByName(history)


def start_duration_alerts(
    feed: DataFrame,
    store: Store,
    rule: BaselineRule = DEFAULT_RULE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Alert on runs whose execution time is an outlier against the job's previously received successful runs.

    Polls must arrive in order. A job's latest poll is re-evaluated when more of its runs arrive, so results
    are independent of micro-batch boundaries. Alerts from earlier polls are final.
    """

    def process_batch(batch_df: DataFrame, batch_store: Store, stage: Stage) -> None:
        new_runs = batch_store.insert_missing(
            TIMED_RUNS, finished_runs(batch_df.filter(F.col("execution_ms") >= 0))
        )
        job_ids = new_runs.select("job_id").distinct()
        recent_runs = stage(batch_store.matching(RECENT_RUNS, job_ids))
        runs = recent_runs.unionByName(new_runs.withColumn("in_open_poll", F.lit(True)))
        candidate_runs = durations.with_baseline(
            runs, ["job_id"], ARRIVAL_ORDER, "execution_ms", rule
        ).filter("in_open_poll")
        alerts, reevaluated_runs = (
            df.withColumn(END_DATE, utc_date("end_time"))
            for df in (
                durations.detect_anomalies(candidate_runs, "execution_ms", rule),
                recent_runs.filter("in_open_poll"),
            )
        )
        run_concurrently(
            store.spark,
            lambda: batch_store.replace_by_key(
                DURATION_ALERTS, alerts, reevaluated_runs
            ),
            lambda: batch_store.replace_by_key(
                RECENT_RUNS, _prune_run_history(runs, rule), job_ids
            ),
        )

    return for_each_batch(feed, store, "duration-alerts", process_batch, every)


def _merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each job's intervals that overlap or are at most ``gap`` apart."""
    job_window = Window.partitionBy("job_id").orderBy("first_end", "last_end")
    prev_max_end = F.max("last_end").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals.withColumn(
        "starts", ~is_true(micros_between(prev_max_end, "first_end") <= to_micros(gap))
    )
    bursts = flagged_df.withColumn(
        "burst", F.count_if("starts").over(job_window)
    ).groupBy("job_id", "burst")
    aggregations = named(
        first_end=F.min("first_end"),
        last_end=F.max("last_end"),
        failed_runs=F.sum("failed_runs"),
    )
    return bursts.agg(*aggregations)


def start_failure_bursts(
    feed: DataFrame,
    store: Store,
    gap: timedelta = timedelta(hours=6),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Sessionize each job's failed runs into bursts, regardless of arrival order. A late run may merge two bursts.

    Failures in the same time bucket of length ``gap`` always belong to one burst, so they are pre-aggregated.
    The rows a task processes per job therefore scale with the time range, not with the number of failures.
    """

    def process_batch(batch_df: DataFrame, batch_store: Store, stage: Stage) -> None:
        new_failures = batch_store.insert_missing(
            FAILED_RUNS, unsuccessful_runs(batch_df.filter(F.col("end_ms") > 0))
        )
        job_ids = new_failures.select("job_id").distinct()
        time_buckets = new_failures.groupBy(
            "job_id", period_index("end_time", gap).alias("period")
        ).agg(
            *named(
                first_end=F.min("end_time"),
                last_end=F.max("end_time"),
                failed_runs=F.count("*"),
            )
        )
        intervals = batch_store.matching(FAILURE_BURSTS, job_ids).unionByName(
            time_buckets.drop("period")
        )
        batch_store.replace_by_key(
            FAILURE_BURSTS, _merge_intervals(intervals, gap), job_ids
        )

    return for_each_batch(feed, store, "failure-bursts", process_batch, every)


def get_burst_alerts(store: Store, min_failures: int = 2) -> DataFrame:
    """Return bursts with at least ``min_failures``. Single failures are stored too, as later ones may extend them."""
    return store.read(FAILURE_BURSTS).filter(F.col("failed_runs") >= min_failures)


def _with_first_call_within_deadline(
    runs: DataFrame, calls: DataFrame, deadline: timedelta
) -> DataFrame:
    within_deadline = micros_between("listed_at", "invoked_at").between(
        0, to_micros(deadline)
    )
    first_calls = (
        lookup_join(calls, runs, "run_id", "inner", within_deadline)
        .groupBy("run_id")
        .agg(F.min(F.struct("invoked_at", "call_id")).alias("first"))
    )
    delay = millis_between("listed_at", "first.invoked_at")
    review_columns = named(
        call_id="first.call_id", delay_ms=delay, overdue=F.isnull("first")
    )
    return runs.join(first_calls, "run_id", "left").select(
        *runs.columns, *review_columns
    )


def start_review_delays(
    feed: DataFrame,
    calls: DataFrame,
    store: Store,
    deadline: timedelta = timedelta(minutes=30),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Join each run of an active job to its first review within the deadline, regardless of arrival order.

    A run is marked overdue until such a review arrives. A stream-stream outer join would instead delay
    the latest runs until the watermark passed them.
    """
    run_columns = ["run_id", "job_id", "listed_at"]
    reviews = calls.filter(
        F.isnotnull("source_run_id") & F.isnull("error")
    ).withColumnRenamed("source_run_id", "run_id")
    events = union_all(
        [
            feed.filter(is_finished()).select(*run_columns),
            reviews.select(*ANSWERED_CALLS.columns),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_store: Store, stage: Stage) -> None:
        staged_df = stage(batch_df)
        # A run and its review are at most `deadline` apart, so only date partitions in that range are read.
        event_micros = F.unix_micros(F.coalesce("listed_at", "invoked_at"))
        deadline_micros = to_micros(deadline)
        days = F.sequence(
            *(
                utc_date(F.timestamp_micros(event_micros + offset))
                for offset in (-deadline_micros, deadline_micros)
            )
        )
        lookup_keys = staged_df.select("run_id", F.explode(days).alias(DAY)).distinct()
        answered_calls = staged_df.filter(F.isnotnull("call_id")).withColumn(
            DAY, utc_date("invoked_at")
        )
        new_calls = batch_store.append(ANSWERED_CALLS, answered_calls)
        new_runs = filter_to_active_jobs(
            staged_df.filter(F.isnull("call_id")), batch_store.read(WATCHED_JOBS)
        )
        runs = union_all(
            df.select(*run_columns)
            for df in (new_runs, batch_store.matching(REVIEW_DELAYS, lookup_keys))
        )
        known_calls = new_calls.unionByName(
            batch_store.matching(ANSWERED_CALLS, lookup_keys)
        )
        delays = _with_first_call_within_deadline(
            runs.distinct(), known_calls, deadline
        )
        batch_store.upsert(REVIEW_DELAYS, delays.withColumn(DAY, utc_date("listed_at")))

    return for_each_batch(events, store, "review-delays", process_batch, every)
