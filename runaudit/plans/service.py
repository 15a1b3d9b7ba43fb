"""Queries that run the service components: installer, watcher, analyzer and request queue."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.functions.columns import first_matching_case, named
from runaudit.functions.messages import DEFAULT_LOCALE
from runaudit.jobs import console, installer, watcher
from runaudit.jobs.analyzer import REPORT_POLICIES, Analyzer
from runaudit.jobs.cycle import run_cycle
from runaudit.operators import cursors, queue
from runaudit.operators.models import RecordedModel
from runaudit.operators.relational import union_all, with_membership_flag
from runaudit.operators.runs import finished_runs
from runaudit.plans.common import AS_OF, build_replay_analyzer, scratch_store
from runaudit.session import materialize, new_scratch_path
from runaudit.sources.lake import Lake, LakeSource, open_lake
from runaudit.sources.store import Store
from runaudit.sources.tables import (
    ANALYSIS_REQUESTS,
    RUN_REPORTS,
    WATCHED_JOBS,
    WATCHER_STATE,
)


def bootstrap_tables(
    spark: SparkSession,
    data: LakeSource,
    schema: str = installer.DEFAULT_SCHEMA,
    locale: str = DEFAULT_LOCALE,
    now: datetime = AS_OF,
) -> DataFrame:
    """Create any missing tables, activate the starter jobs and return the job registry."""
    lake = open_lake(spark, data)
    store = installer.open_schema(lake, new_scratch_path(spark, "warehouse"), schema)
    installer.install(
        store, installer.select_starter_jobs(lake.job_catalog), now, locale
    )
    return store.read(WATCHED_JOBS)


def watcher_tick(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Run one watcher poll and return the request queue."""
    store = scratch_store(open_lake(spark, data))
    watcher.poll_once(store, now)
    return store.read(ANALYSIS_REQUESTS).drop("analyzer_run_id")


def _get_new_reports(store: Store, lake: Lake) -> DataFrame:
    return store.read(RUN_REPORTS).join(lake.run_reports, "report_id", "left_anti")


def analyze_requests(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Run the analyzer once on the open requests, replaying recorded reviews, and return the new reports."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    build_replay_analyzer(store).analyze(store, now)
    return _get_new_reports(store, lake).select(
        "source_run_id",
        "source_job_id",
        "scenario",
        "report_locale",
        "score",
        "verdict",
        "severity",
        "policy_hash",
    )


def analyze_with_routed_policies(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Evaluate each open request against the policy routed to its job and return the reports."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    Analyzer(None, RecordedModel(lake.model_calls)).analyze(store, now)
    reports_df = store.read(RUN_REPORTS).join(
        store.read(REPORT_POLICIES), ["source_run_id", "report_id"]
    )
    return reports_df.select(
        "source_run_id", "policy_name", "policy_hash", "score", "verdict"
    )


def console_after_cycle(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Run one audit cycle and summarize each watched job's watcher state, queue and reports."""
    store = scratch_store(open_lake(spark, data))
    run_cycle(store, build_replay_analyzer(store), now)
    return console.job_overview(store)


def lookup_stored_reports(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Run the analyzer once and return the stored metrics for each run referenced by the queue or console.

    ``report`` indicates whether the run's report is ``new``, ``earlier`` or ``not_found``. A run without stored
    metrics produces one row, at position 0.
    """
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    build_replay_analyzer(store).analyze(store, now)
    run_ids_df = union_all(
        df.select("source_run_id")
        for df in (lake.analysis_requests, lake.console_requests)
    )
    run_ids_df = run_ids_df.dropna().distinct()
    reports_df = with_membership_flag(
        console.find_reports(store, run_ids_df),
        lake.run_reports,
        ["source_run_id", "report_id"],
        "earlier",
    )
    report_status = first_matching_case(
        not_found=F.isnull("report_id"), earlier=F.col("earlier")
    ).otherwise("new")
    metrics_df = run_ids_df.join(reports_df, "source_run_id", "left").select(
        "source_run_id",
        report_status.alias("report"),
        F.posexplode_outer("metrics").alias("place", "metric"),
    )
    position = F.zeroifnull(F.col("place") + 1).alias("position")
    return metrics_df.select(
        "source_run_id",
        position,
        "report",
        "metric.metric_key",
        "metric.metric_value",
        "metric.passed",
    )


def audit_cycle_with_restart(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Simulate crash recovery in an audit cycle and return the outcome of each request.

    The cycle restarts twice: between writing requests and cursors, and between writing reports and completing requests.
    """
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    analyzer = build_replay_analyzer(store)
    for stop_after in (ANALYSIS_REQUESTS, RUN_REPORTS, None):
        run_cycle(store, analyzer, now, stop_after=stop_after)

    requests_df = with_membership_flag(
        store.read(ANALYSIS_REQUESTS),
        lake.analysis_requests,
        "source_run_id",
        "was_queued",
    )
    requests_df = with_membership_flag(
        requests_df, _get_new_reports(store, lake), "source_run_id", "analyzed"
    )
    with_counts_df = requests_df.join(
        store.read(RUN_REPORTS).groupBy("source_run_id").count(),
        "source_run_id",
        "left",
    )
    outcome_columns = named(
        is_new=~F.col("was_queued"), report_count=F.zeroifnull("count")
    )
    return with_counts_df.select(
        "source_run_id", "source_job_id", "status", *outcome_columns, "analyzed"
    )


def new_runs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return the finished runs of active jobs that the next watcher poll will process."""
    lake = open_lake(spark, data)
    cursors_df = cursors.get_active_cursors(lake.watched_jobs, lake.watcher_state)
    new_runs_df = cursors.find_new_runs(lake.job_runs, cursors_df)
    return new_runs_df.select(
        "run_id", "job_id", "end_time", "result_state", "scenario"
    )


def advance_cursors(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Advance each active job's cursor past its new runs and return the watcher state."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    cursors_df = cursors.get_active_cursors(
        lake.watched_jobs, store.read(WATCHER_STATE)
    )
    advanced_df = materialize(
        cursors.advance(
            cursors_df, cursors.find_new_runs(lake.job_runs, cursors_df), now
        )
    )
    store.upsert(WATCHER_STATE, advanced_df)
    counts_df = advanced_df.select("job_id", "new_runs")
    return (
        store.read(WATCHER_STATE)
        .join(counts_df, "job_id", "left")
        .fillna({"new_runs": 0})
    )


def missed_runs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find runs that a cursor skipped without analysis, so they can be queued for catch-up."""
    lake = open_lake(spark, data)
    cursors_df = cursors.get_active_cursors(lake.watched_jobs, lake.watcher_state)
    return cursors.find_missed_runs(
        finished_runs(lake.job_runs),
        cursors_df,
        lake.analysis_requests,
        lake.run_reports,
    )


def backfill_runs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return the runs to backfill for reactivated jobs, with the reason for each."""
    lake = open_lake(spark, data)
    return cursors.find_backfill_runs(
        finished_runs(lake.job_runs), lake.console_requests, lake.analysis_requests
    )


def catch_up_runs(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Enqueue missed and backfill runs and return the new requests."""
    return watcher.enqueue_missed_and_backfill_runs(
        scratch_store(open_lake(spark, data)), now
    ).drop("analyzer_run_id", "updated_at", "error")


def stalled_requests(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF, min_hours: float = 6
) -> DataFrame:
    """Find open requests that cannot progress because their run is unknown or never finished."""
    lake = open_lake(spark, data)
    return queue.find_stalled(
        lake.analysis_requests, lake.job_runs, now, timedelta(hours=min_hours)
    )


def complete_reported_requests(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Complete requests that have a report but a stale status, and return the queue."""
    store = scratch_store(open_lake(spark, data))
    repaired_df = watcher.repair_queue(store, now)
    requests_df = with_membership_flag(
        store.read(ANALYSIS_REQUESTS), repaired_df, "source_run_id", "repaired"
    )
    return requests_df.select(
        "source_run_id", "status", "updated_at", "error", "repaired"
    )


def request_backlog(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Summarize the request backlog and the turnaround time of completed analyses per job."""
    return queue.summarize_backlog(open_lake(spark, data).analysis_requests)
