"""Read-only queries over an installation's tables for the console."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import named
from runaudit.operators import queue, reports
from runaudit.sources.store import Store
from runaudit.sources.tables import (
    ANALYSIS_REQUESTS,
    QUALITY_METRICS,
    RUN_REPORTS,
    WATCHED_JOBS,
    WATCHER_STATE,
    Table,
)


def job_overview(store: Store) -> DataFrame:
    """Return each watched job with its watcher state, running and failed request counts, and report summary."""
    job_id = F.col("source_job_id").alias("job_id")
    request_counts = (
        store.read(ANALYSIS_REQUESTS)
        .groupBy(job_id)
        .agg(
            F.count_if(queue.has_status(queue.RUNNING)).alias("open_requests"),
            F.count_if(queue.has_status(queue.FAILED)).alias("failed_requests"),
        )
    )
    latest_report = F.max(F.struct(*reports.CREATION_ORDER))
    report_stats = (
        store.read(RUN_REPORTS)
        .groupBy(job_id)
        .agg(
            *named(
                reports=F.count("*"),
                newest_run_id=latest_report["source_run_id"],
                newest_report_at=latest_report["created_at"],
            )
        )
    )
    jobs = store.read(WATCHED_JOBS).select("job_id")
    for job_stats in (
        store.read(WATCHER_STATE).select("job_id", "last_run_id", "last_checked_at"),
        request_counts,
        report_stats,
    ):
        jobs = jobs.join(job_stats, "job_id", "left")
    return jobs.fillna(0, ["open_requests", "failed_requests", "reports"])


def find_reports(store: Store, run_ids: DataFrame | Iterable[int]) -> DataFrame:
    """Return the full report of each run that has one, with its visible ``evidence`` and stored ``metrics``.

    ``run_ids`` is either a list, which allows predicate pushdown, or a DataFrame with a ``source_run_id`` column.
    """
    run_id_list = None if isinstance(run_ids, DataFrame) else list(run_ids)

    def read_for_runs(table: Table) -> DataFrame:
        if run_id_list is None:
            return store.matching(table, run_ids)
        return store.read(table).filter(F.col("source_run_id").isin(run_id_list))

    return reports.with_metrics(
        reports.build_details(read_for_runs(RUN_REPORTS)),
        read_for_runs(QUALITY_METRICS),
    )
