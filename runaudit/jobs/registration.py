"""Apply the console's registrations, pauses and policy changes to the stored registry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from runaudit.operators import edits
from runaudit.operators.relational import union_all
from runaudit.session import run_concurrently, staging
from runaudit.sources.store import Store
from runaudit.sources.tables import (
    AUDIT_LOG,
    BY_REQUEST,
    DAY,
    JOB_CATALOG,
    WATCHED_JOBS,
    Table,
)

REJECTED_EDITS = Table(
    "rejected_edits",
    "request_id bigint, kind string, job_id bigint, reason string",
    BY_REQUEST,
    DAY,
)


def find_unprocessed_edits(step: Store, console_requests: DataFrame) -> DataFrame:
    """Return the registrations and updates that have been neither logged nor rejected."""
    requested_edits = edits.extract_edits(console_requests)
    processed_ids = union_all(
        step.matching(table, requested_edits).select("request_id")
        for table in (AUDIT_LOG, REJECTED_EDITS)
    )
    return requested_edits.join(processed_ids, "request_id", "left_anti")


def record_outcomes(
    step: Store, validated_edits: DataFrame, watched: DataFrame
) -> None:
    """Apply accepted edits to ``watched``, upsert the resulting rows and record each edit's latest outcome."""
    run_concurrently(
        step.spark,
        lambda: step.replace_by_key(
            REJECTED_EDITS, edits.filter_rejected(validated_edits), validated_edits
        ),
        lambda: step.upsert(
            WATCHED_JOBS,
            edits.build_registry_updates(
                edits.filter_accepted(validated_edits), watched
            ),
        ),
        lambda: step.upsert(
            AUDIT_LOG, edits.build_audit_events(edits.filter_accepted(validated_edits))
        ),
    )


def apply_edits(step: Store, console_requests: DataFrame) -> None:
    """Validate unprocessed edits, merge the accepted ones into the registry and log each outcome.

    The three writes form one logical transaction, so ``step`` must come from ``Store.once``. After a crash,
    rerunning the same step with the same requests completes the missing writes.
    """
    if not step.step:
        raise ValueError(
            "Registry edits must be applied in a named step; see Store.once"
        )
    watched = step.read(WATCHED_JOBS)
    with staging(step.spark) as stage:
        record_outcomes(
            step,
            stage(
                edits.validate_edits(
                    find_unprocessed_edits(step, console_requests),
                    watched,
                    step.read(JOB_CATALOG),
                )
            ),
            watched,
        )
