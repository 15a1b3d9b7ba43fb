"""Queries on the registry of watched jobs, its edits and its policy assignments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.jobs import installer, registration
from runaudit.operators import edits, policies, registry
from runaudit.operators.runs import finished_runs
from runaudit.plans.common import AS_OF, scratch_store
from runaudit.session import materialize
from runaudit.sources.lake import Lake, LakeSource, open_lake
from runaudit.sources.tables import AUDIT_LOG, WATCHED_JOBS

# Default search terms: a padded name, an ID, a non-ASCII name, an owner, a literal percent sign and match-all.
SAVED_SEARCHES = (" LTV ", "14", "ÜBERSICHT", "7@", "%", "")


def _validate_edits(lake: Lake) -> DataFrame:
    return edits.validate_edits(
        edits.extract_edits(lake.console_requests), lake.watched_jobs, lake.job_catalog
    )


def _get_accepted_edits(lake: Lake) -> DataFrame:
    return materialize(edits.filter_accepted(_validate_edits(lake)))


def _write_audit_log(lake: Lake) -> DataFrame:
    return scratch_store(lake).append(
        AUDIT_LOG, edits.build_audit_events(_get_accepted_edits(lake))
    )


def apply_registry_edits(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Apply the console's registrations, pauses and policy changes, and return the updated registry."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    registration.apply_edits(store.once("edits"), lake.console_requests)
    return store.read(WATCHED_JOBS)


def rejected_registry_edits(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return the rejected registry edits with their rejection reasons."""
    return edits.filter_rejected(_validate_edits(open_lake(spark, data))).drop("day")


def registry_audit_log(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Write and return the registry audit log, with one event per accepted edit."""
    events = edits.with_details(_write_audit_log(open_lake(spark, data)))
    return events.select(
        "request_id",
        "job_id",
        "action",
        "actor",
        "enabled",
        "policy_version",
        "event_time",
    )


def latest_audit_events(
    spark: SparkSession, data: LakeSource, limit: int = 30
) -> DataFrame:
    """Return the latest registry changes from the stored audit log."""
    events = edits.get_latest_events(_write_audit_log(open_lake(spark, data)), limit)
    return events.select(
        "position",
        "request_id",
        "job_id",
        "action",
        "actor",
        "policy_version",
        "event_time",
    )


def policy_assignment_history(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return the history of each job's policy and enabled state as validity intervals (SCD Type 2)."""
    lake = open_lake(spark, data)
    history = edits.build_assignment_history(
        _get_accepted_edits(lake), lake.watched_jobs
    )
    return history.select(
        "job_id", "stretch_no", "enabled", "policy_version", "valid_from", "valid_to"
    )


def policy_at_run_end(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Look up the job's watch status and policy as of each run's end time."""
    lake = open_lake(spark, data)
    return edits.with_state_at_run_end(
        finished_runs(lake.job_runs), _get_accepted_edits(lake), lake.watched_jobs
    )


def registry_status(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return each watched job with its watcher state and whether it is still visible to the service."""
    lake = open_lake(spark, data)
    return registry.status(lake.watched_jobs, lake.watcher_state, lake.job_catalog)


def registry_kpis(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Count the watched jobs that are enabled, paused or not visible to the service."""
    lake = open_lake(spark, data)
    return registry.compute_kpis(lake.watched_jobs, lake.job_catalog)


def search_jobs(
    spark: SparkSession,
    data: LakeSource,
    terms: Sequence[str] = SAVED_SEARCHES,
    limit: int = 40,
) -> DataFrame:
    """Find the visible jobs matching each term by name, ID or owner, and flag those already registered."""
    lake = open_lake(spark, data)
    matches = registry.search(lake.job_catalog, terms, limit)
    return registry.with_registration(matches, lake.watched_jobs, lake.run_reports)


def preflight_jobs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Check whether each watched or requested job can be audited, and report the missing permission if not."""
    lake = open_lake(spark, data)
    return registry.preflight(
        lake.watched_jobs, lake.console_requests, lake.job_catalog, lake.workspace_files
    )


def resolve_output_tables(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Resolve the tables to audit for each watched job from its override, falling back to lineage."""
    lake = open_lake(spark, data)
    return registry.get_output_tables(lake.watched_jobs, lake.job_catalog)


def load_policies(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Store the valid policies and return every policy file's hash, main settings and validation error, if any."""
    lake = open_lake(spark, data)
    parsed = materialize(policies.parse(lake.workspace_files))
    installer.store_policies(scratch_store(lake), parsed, now)
    return parsed.select(
        "policy_name",
        "policy_hash",
        "policy_version",
        "min_completeness",
        "max_freshness_days",
        F.array_size("instructions").alias("instruction_count"),
        "problem",
    )


def route_policies(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Select a policy for each job by explicit mapping, name, tag, owner or workload."""
    lake = open_lake(spark, data)
    return policies.route(
        lake.job_catalog, lake.watched_jobs, policies.parse(lake.workspace_files)
    )
