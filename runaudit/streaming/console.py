"""Update the job registry from the stream of console requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runaudit.jobs.registration import (
    REJECTED_EDITS,
    record_outcomes,
    find_unprocessed_edits,
)
from runaudit.operators import edits, merges
from runaudit.operators.relational import lookup_join
from runaudit.session import Stage
from runaudit.sources.store import Store
from runaudit.sources.tables import AUDIT_LOG, BY_JOB, JOB_CATALOG, WATCHED_JOBS, Table
from runaudit.streaming.runner import for_each_batch

# Per-job state: the edits with the latest timestamp, and the registry row (if any) from before those edits.
OPEN_EDITS = Table(
    "open_edits",
    """request_id bigint, received_at timestamp, kind string, job_id bigint, set_enabled boolean,
    set_version string, actor string, day date""",
    BY_JOB,
)
SETTLED_JOBS = Table("settled_jobs", WATCHED_JOBS.ddl, BY_JOB)


def start_registry_edits(
    console: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Apply and log each edit exactly once, even if it is redelivered.

    Batches must arrive in ``received_at`` order. A job's latest edits are revalidated when another edit with the
    same timestamp arrives, so results are independent of micro-batch boundaries. Earlier edits are final.
    """

    def process_batch(batch_df: DataFrame, batch_store: Store, stage: Stage) -> None:
        new_edits = stage(find_unprocessed_edits(batch_store, batch_df))
        earliest_per_job = new_edits.groupBy("job_id").agg(
            F.min("received_at").alias("earliest")
        )
        needs_replay = F.col("earliest") <= F.col("received_at")
        replay_edits = lookup_join(
            batch_store.read(OPEN_EDITS),
            earliest_per_job,
            "job_id",
            "left_semi",
            needs_replay,
        )
        watched_jobs = batch_store.matching(WATCHED_JOBS, earliest_per_job)
        prior_state = stage(
            merges.replace_by_key(
                watched_jobs,
                batch_store.matching(SETTLED_JOBS, replay_edits),
                replay_edits,
                BY_JOB,
            )
        )
        validated_edits = stage(
            edits.validate_edits(
                new_edits.unionByName(replay_edits),
                prior_state,
                batch_store.read(JOB_CATALOG),
            )
        )
        record_outcomes(batch_store, validated_edits, prior_state)

        edits_with_max_time = lookup_join(
            validated_edits,
            validated_edits.groupBy("job_id").agg(F.max("received_at").alias("newest")),
            "job_id",
        )
        finalized_updates = edits.build_registry_updates(
            edits.filter_accepted(edits_with_max_time.filter("received_at < newest")),
            prior_state,
        )
        batch_store.replace_by_key(
            SETTLED_JOBS,
            merges.upsert(prior_state, finalized_updates, BY_JOB),
            earliest_per_job,
        )
        batch_store.upsert(
            OPEN_EDITS, edits_with_max_time.filter("received_at = newest")
        )

    return for_each_batch(console, store, "registry-edits", process_batch, every)


def registry_with_edit_counts(store: Store) -> DataFrame:
    """Return each watched job with its counts of accepted and rejected edits."""
    jobs = store.read(WATCHED_JOBS).select("job_id", "enabled", "policy_version")
    for table, count_column in (
        (AUDIT_LOG, "accepted_edits"),
        (REJECTED_EDITS, "rejected_edits"),
    ):
        counts = (
            store.read(table).groupBy("job_id").agg(F.count("*").alias(count_column))
        )
        jobs = jobs.join(counts, "job_id", "left").fillna({count_column: 0})
    return jobs
