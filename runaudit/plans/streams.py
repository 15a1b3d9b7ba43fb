"""Queries that run a streaming job over all available rows of a lake table and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runaudit.plans.common import build_replay_analyzer, scratch_store
from runaudit.sources import tables
from runaudit.sources.lake import LakeSource, open_lake
from runaudit.streaming import alerts, console, feed, totals


def stream_audit_runs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Generate a scored report for each new run of a watched job as it arrives on the feed."""
    lake = open_lake(spark, data)
    store = scratch_store(lake, without=[tables.ANALYSIS_REQUESTS, tables.RUN_REPORTS])
    feed.start_audit(
        lake.stream(tables.JOB_RUNS), store, lambda: build_replay_analyzer(store)
    ).awaitTermination()
    return store.read(tables.RUN_REPORTS).select(
        "source_run_id", "source_job_id", "score", "verdict", "severity"
    )


def stream_late_runs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return each finished run with its job's cursor at listing time and a late-arrival flag."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    feed.start_lateness(lake.stream(tables.JOB_RUNS), store).awaitTermination()
    return store.read(feed.RUN_LATENESS)


def stream_unique_requests(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Enqueue exactly one request per run, using the report locale in effect at the time, and return the queue."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    feed.start_requests(lake.stream(tables.JOB_RUNS), store).awaitTermination()
    return store.read(tables.ANALYSIS_REQUESTS).drop(
        "analyzer_run_id", "updated_at", "error"
    )


def stream_duration_anomalies(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Emit alerts for execution times that are anomalous relative to the job's successful runs seen so far."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    alerts.start_duration_alerts(lake.stream(tables.JOB_RUNS), store).awaitTermination()
    return store.read(alerts.DURATION_ALERTS)


def stream_failure_bursts(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Group each job's failed runs into bursts and emit one alert per burst."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    alerts.start_failure_bursts(lake.stream(tables.JOB_RUNS), store).awaitTermination()
    return alerts.get_burst_alerts(store)


def stream_review_delays(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Match each run of a watched job to its first review within 30 minutes, or mark it as overdue."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    alerts.start_review_delays(
        lake.stream(tables.JOB_RUNS), lake.stream(tables.MODEL_CALLS), store
    ).awaitTermination()
    return store.read(alerts.REVIEW_DELAYS).drop("listed_at")


def stream_output_profiles(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Incrementally update each run's data quality counts as its output rows arrive."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    totals.start_output_profiles(
        lake.stream(tables.CUSTOMER_LTV), store
    ).awaitTermination()
    return store.read(totals.OUTPUT_PROFILES)


def stream_customer_ltv(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Incrementally update each customer's lifetime value as transactions arrive."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    totals.start_customer_values(
        lake.stream(tables.CUSTOMER_EVENTS), store
    ).awaitTermination()
    return store.read(totals.CUSTOMER_VALUES)


def stream_model_health(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Aggregate each model endpoint's errors, throttling and latency over a one-hour sliding window."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    totals.start_model_health(lake.stream(tables.MODEL_CALLS), store).awaitTermination()
    return store.read(totals.MODEL_HEALTH)


def stream_registry_edits(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Apply console edits to the registry and return it with accepted and rejected edit counts per job."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    console.start_registry_edits(
        lake.stream(tables.CONSOLE_REQUESTS), store
    ).awaitTermination()
    return console.registry_with_edit_counts(store)
