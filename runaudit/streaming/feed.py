"""Consume the run feed: flag late runs, enqueue analysis requests, and audit runs as they finish.

A poll is the set of runs with the same ``listed_at``. The feed must deliver polls in order, but may split a poll
across micro-batches and redeliver any run at any time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runaudit.functions.clock import timestamp_literal
from runaudit.functions.columns import named
from runaudit.jobs.analyzer import Analyzer
from runaudit.jobs.installer import get_installed_locale
from runaudit.jobs.watcher import synthetic_analyzer_id
from runaudit.operators import cursors, queue
from runaudit.operators.ordered import running_max, with_preceding
from runaudit.operators.relational import lookup_join
from runaudit.operators.runs import (
    finished_records,
    finished_runs,
    deduplicate_runs,
    run_sort_key,
)
from runaudit.session import Stage, run_concurrently
from runaudit.sources.store import Store
from runaudit.sources.tables import (
    ANALYSIS_REQUESTS,
    BY_JOB,
    CONSOLE_REQUESTS,
    END_DATE,
    WATCHED_JOBS,
    WATCHER_STATE,
    Table,
)
from runaudit.streaming.runner import for_each_batch

_CURSOR_DDL = "struct<end_time: timestamp, run_id: bigint>"
# Per-job state: the latest poll and the cursor before and after it. More runs from that poll may still arrive.
_PROGRESS_DDL = (
    f"job_id bigint, polled_at timestamp, before {_CURSOR_DDL}, after {_CURSOR_DDL}"
)

LATENESS_PROGRESS = Table("lateness_progress", _PROGRESS_DDL, BY_JOB)
AUDIT_PROGRESS = Table("audit_progress", _PROGRESS_DDL, BY_JOB)
RUN_LATENESS = Table(
    "run_lateness",
    "run_id bigint, job_id bigint, cursor_end_time timestamp, cursor_run_id bigint, is_late boolean",
    ("run_id",),
    END_DATE,
)


def _build_poll_cursors(
    runs: DataFrame, store: Store, progress_table: Table
) -> DataFrame:
    """Return one row per job and poll in the batch, with the job's cursor ``before`` and ``after`` that poll."""
    polls = runs.groupBy("job_id", "listed_at").agg(
        F.max(run_sort_key()).alias("furthest")
    )
    polls_with_prev_max = with_preceding(
        polls, ["job_id"], ["listed_at"], earlier=running_max("furthest")
    )
    job_ids = runs.select("job_id").distinct()
    job_state = store.matching(WATCHER_STATE, job_ids).join(
        store.matching(progress_table, job_ids), "job_id", "full"
    )
    current_cursor = F.coalesce("after", cursors.stored_cursor())
    start_cursor = F.when(
        F.col("listed_at") <= F.col("polled_at"), F.col("before")
    ).otherwise(current_cursor)
    return lookup_join(polls_with_prev_max, job_state, "job_id").select(
        "job_id",
        "listed_at",
        *named(
            polled_at=F.greatest("listed_at", "polled_at"),
            before=F.greatest(start_cursor, "earlier"),
            after=F.greatest(current_cursor, "earlier", "furthest"),
        ),
    )


def _flag_late_runs(runs: DataFrame, poll_cursors: DataFrame) -> DataFrame:
    runs_with_cursor = lookup_join(
        runs,
        poll_cursors.select("job_id", "listed_at", "before"),
        ["job_id", "listed_at"],
    )
    return runs_with_cursor.withColumn("is_late", run_sort_key() <= F.col("before"))


def _aggregate_poll_progress(poll_cursors: DataFrame) -> DataFrame:
    return poll_cursors.groupBy("job_id").agg(
        *(F.max(name).alias(name) for name in ("polled_at", "before", "after"))
    )


def _get_watched_job_records(batch_df: DataFrame, store: Store) -> DataFrame:
    return cursors.filter_to_active_jobs(
        finished_records(batch_df), store.read(WATCHED_JOBS)
    )


def _build_new_requests(runs: DataFrame, store: Store, stage: Stage) -> DataFrame:
    """Build a request for each run without one, using the report locale in effect when the run was listed."""
    new_requests = stage(
        store.missing(
            ANALYSIS_REQUESTS, queue.create_requests(runs, F.col("listed_at"))
        )
    )
    return queue.with_locale(
        new_requests, store.read(CONSOLE_REQUESTS), get_installed_locale(store)
    )


def start_lateness(
    feed: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Record whether each run arrived at or behind its job's cursor, in which case a watcher would skip it."""

    def process_batch(batch_df: DataFrame, batch_store: Store, stage: Stage) -> None:
        runs = stage(
            finished_runs(batch_df).select(
                "run_id", "job_id", "end_time", END_DATE, "listed_at"
            )
        )
        poll_cursors = stage(_build_poll_cursors(runs, batch_store, LATENESS_PROGRESS))
        cursor_columns = named(
            cursor_end_time="before.end_time", cursor_run_id="before.run_id"
        )
        run_concurrently(
            store.spark,
            lambda: batch_store.insert_missing(
                RUN_LATENESS,
                _flag_late_runs(runs, poll_cursors).select("*", *cursor_columns),
            ),
            lambda: batch_store.upsert(
                LATENESS_PROGRESS, _aggregate_poll_progress(poll_cursors)
            ),
        )

    return for_each_batch(feed, store, "lateness", process_batch, every)


def start_requests(
    feed: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Enqueue exactly one request per run of an active job, even for late or duplicate records."""

    def process_batch(batch_df: DataFrame, batch_store: Store, stage: Stage) -> None:
        batch_store.append(
            ANALYSIS_REQUESTS,
            _build_new_requests(
                deduplicate_runs(_get_watched_job_records(batch_df, batch_store)),
                batch_store,
                stage,
            ),
        )

    return for_each_batch(feed, store, "requests", process_batch, every)


def start_audit(
    feed: DataFrame,
    store: Store,
    current_analyzer: Callable[[], Analyzer],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Store a scored report for each run of an active job that arrives ahead of the job's cursor.

    ``current_analyzer`` is called for every micro-batch, so policy changes take effect without a restart.
    """

    def process_batch(batch_df: DataFrame, batch_store: Store, stage: Stage) -> None:
        now = datetime.now(timezone.utc)
        records = stage(_get_watched_job_records(batch_df, batch_store))
        poll_cursors = stage(_build_poll_cursors(records, batch_store, AUDIT_PROGRESS))
        on_time_runs = deduplicate_runs(
            _flag_late_runs(records, poll_cursors).filter(~F.col("is_late"))
        )
        batch_store.append(
            ANALYSIS_REQUESTS,
            queue.launch(
                _build_new_requests(on_time_runs, batch_store, stage),
                synthetic_analyzer_id(now),
                now,
            ),
        )
        # Use the unscoped store: the analyzer is already idempotent and must see the requests this batch added.
        current_analyzer().analyze(store, now, records)
        progress = batch_store.upsert(
            AUDIT_PROGRESS, _aggregate_poll_progress(poll_cursors)
        )
        batch_store.upsert(
            WATCHER_STATE,
            progress.select(
                *cursors.cursor_state_columns(F.col("after"), timestamp_literal(now))
            ),
        )

    return for_each_batch(feed, store, "audit", process_batch, every)
