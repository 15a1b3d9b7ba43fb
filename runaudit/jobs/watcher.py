"""The watcher: poll watched jobs for new runs and enqueue analysis requests."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import EPOCH, timestamp_literal, to_micros
from runaudit.jobs.installer import get_installed_locale
from runaudit.jobs.registration import REJECTED_EDITS
from runaudit.operators import cursors, edits, merges, queue
from runaudit.operators.relational import union_all
from runaudit.operators.runs import finished_runs, unsuccessful_runs
from runaudit.session import materialize, staging
from runaudit.sources import tables
from runaudit.sources.store import Store
from runaudit.sources.tables import ANALYSIS_REQUESTS, WATCHER_STATE, Table


def synthetic_analyzer_id(now: datetime) -> int:
    """Return an id for an analyzer pass with no platform run. It is negative to avoid colliding with real run ids."""
    return -to_micros(now - EPOCH)


def report_locale(store: Store, now: datetime) -> Column:
    """Return the locale for new reports: the latest one set in the console, falling back to the installed locale."""
    return queue.locale_at(
        store.read(tables.CONSOLE_REQUESTS), now, get_installed_locale(store)
    )


def poll_in_steps(
    store: Store, now: datetime, analyzer_run_id: int | None = None
) -> Iterator[Table]:
    """Run one watcher pass, yielding each table as soon as it is written.

    Requests are written before cursors. After a crash between the two writes, the next pass finds the same
    runs again and skips them as already queued.
    """
    job_runs = store.read(tables.JOB_RUNS)
    open_requests = store.open_rows(ANALYSIS_REQUESTS)
    active_cursors = cursors.get_active_cursors(
        store.read(tables.WATCHED_JOBS), store.read(WATCHER_STATE)
    )
    with staging(store.spark) as stage:
        new_runs = stage(
            cursors.find_new_runs(job_runs, active_cursors).select(
                "run_id", "job_id", "end_time", "end_date", "scenario"
            )
        )

        candidate_requests = queue.create_requests(
            new_runs, timestamp_literal(now), report_locale=report_locale(store, now)
        )
        new_requests = store.missing(ANALYSIS_REQUESTS, candidate_requests)
        launched_requests = queue.launch(
            union_all([open_requests, new_requests]),
            analyzer_run_id or synthetic_analyzer_id(now),
            now,
        )
        abandoned_requests = queue.fail_abandoned(
            open_requests, unsuccessful_runs(job_runs), now
        )
        store.upsert(
            ANALYSIS_REQUESTS, union_all([abandoned_requests, launched_requests])
        )
        yield ANALYSIS_REQUESTS

        store.upsert(WATCHER_STATE, cursors.advance(active_cursors, new_runs, now))
        yield WATCHER_STATE


def poll_once(
    store: Store, now: datetime, analyzer_run_id: int | None = None
) -> list[Table]:
    """Fail requests abandoned by unsuccessful analyzer runs, enqueue and launch new ones, and save the cursors.

    ``analyzer_run_id`` is the platform run that will analyze the batch, if any. Return the tables
    written; the number of writes does not grow with the number of runs.
    """
    return list(poll_in_steps(store, now, analyzer_run_id))


def enqueue_missed_and_backfill_runs(store: Store, now: datetime) -> DataFrame:
    """Enqueue runs missed by the cursors and runs requested for backfill. Return the new requests.

    Only accepted registry edits are considered, and only jobs that are active after those edits are applied.
    """
    runs = finished_runs(store.read(tables.JOB_RUNS))
    requests = store.read(ANALYSIS_REQUESTS)
    console_requests = store.read(tables.CONSOLE_REQUESTS)
    watched = store.read(tables.WATCHED_JOBS)
    candidate_edits = store.missing(
        REJECTED_EDITS, edits.extract_edits(console_requests)
    )
    accepted_edits = materialize(
        edits.filter_accepted(
            edits.validate_edits(
                candidate_edits, watched, store.read(tables.JOB_CATALOG)
            )
        )
    )
    registry = merges.upsert(
        watched, edits.build_registry_updates(accepted_edits, watched), tables.BY_JOB
    )
    effective_requests = console_requests.filter(F.col("kind") == "backfill").union(
        console_requests.join(accepted_edits, "request_id", "left_semi")
    )

    active_cursors = cursors.get_active_cursors(watched, store.read(WATCHER_STATE))
    missed_runs = cursors.find_missed_runs(
        runs, active_cursors, requests, store.read(tables.RUN_REPORTS)
    )
    backfill_runs = cursors.find_backfill_runs(runs, effective_requests, requests)
    candidate_run_ids = missed_runs.select("run_id").union(
        backfill_runs.select("run_id")
    )
    runs_to_enqueue = cursors.filter_to_active_jobs(
        runs.join(candidate_run_ids, "run_id", "left_semi"), registry
    )
    new_requests = queue.create_requests(
        runs_to_enqueue, timestamp_literal(now), report_locale=report_locale(store, now)
    )
    return store.append(ANALYSIS_REQUESTS, new_requests)


def repair_queue(store: Store, now: datetime) -> DataFrame:
    """Complete and return the requests that already have a report but were left open by a crash."""
    completed_requests = queue.complete_reported(
        store.read(ANALYSIS_REQUESTS), store.read(tables.RUN_REPORTS), now
    )
    return store.update(
        ANALYSIS_REQUESTS,
        completed_requests.select("source_run_id", "status", "updated_at"),
    )
