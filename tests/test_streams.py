"""Tests that streaming results match batch results despite micro-batch boundaries, duplicates, crashes and restarts."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from runaudit.jobs import ingestion
from runaudit.plans import sql, streams
from runaudit.plans.common import build_replay_analyzer, scratch_store
from runaudit.sources import tables
from runaudit.sources.lake import Lake
from runaudit.sources.store import Store
from runaudit.streaming import console, feed, totals
from runaudit.streaming.runner import POLL_INTERVAL
from tests import builders as b
from tests.comparison import assert_same_rows, run_duckdb_query

NUM_BATCHES = 3
DUPLICATE_TOLERANT_TABLES = (tables.JOB_RUNS, tables.CONSOLE_REQUESTS)

# Maps each stream to its source tables and the columns that define their required arrival order, if any.
STREAM_SOURCES = {
    "stream_audit_runs": {tables.JOB_RUNS: ["listed_at"]},
    "stream_late_runs": {tables.JOB_RUNS: ["listed_at"]},
    "stream_duration_anomalies": {tables.JOB_RUNS: ["listed_at"]},
    "stream_unique_requests": {tables.JOB_RUNS: []},
    "stream_failure_bursts": {tables.JOB_RUNS: []},
    "stream_review_delays": {tables.JOB_RUNS: [], tables.MODEL_CALLS: []},
    "stream_output_profiles": {tables.CUSTOMER_LTV: []},
    "stream_customer_ltv": {tables.CUSTOMER_EVENTS: []},
    "stream_model_health": {tables.MODEL_CALLS: []},
    "stream_registry_edits": {tables.CONSOLE_REQUESTS: ["received_at"]},
}


def split_into_batch_files(
    source: Path, target: Path, table: tables.Table, sort_columns: list[str]
) -> None:
    """Split a table into batch files at arbitrary rows, duplicating some runs and requests in later files."""
    rng = Random(3)
    rows = pq.read_table(source).to_pylist()
    rng.shuffle(rows)
    rows.sort(key=lambda row: [row[column] for column in sort_columns])
    target.mkdir()
    for batch_id in range(NUM_BATCHES):
        start, end = (
            len(rows) * boundary // NUM_BATCHES for boundary in (batch_id, batch_id + 1)
        )
        duplicates = (
            rng.sample(rows[:start], start // 4)
            if table in DUPLICATE_TOLERANT_TABLES
            else []
        )
        b.write_rows(
            target / f"{batch_id}.parquet", table, rows[start:end] + duplicates
        )
        os.utime(target / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))


def count_committed_batches(store: Store) -> int:
    return len(list(Path(store.root).glob("_streams/*/commits/[0-9]")))


@pytest.fixture
def stores(monkeypatch) -> dict[str, Store]:
    """Patch the built-in streams to read one file per batch and reuse one store per lake directory across restarts."""
    stores_by_dir, original_stream = {}, Lake.stream

    def get_or_create_store(lake: Lake, **options) -> Store:
        return stores_by_dir.setdefault(lake.folder, scratch_store(lake, **options))

    monkeypatch.setattr(streams, "scratch_store", get_or_create_store)
    monkeypatch.setattr(
        Lake,
        "stream",
        lambda lake, table: original_stream(lake, table, files_per_batch=1),
    )
    return stores_by_dir


@pytest.fixture
def crashes(monkeypatch) -> dict[str, set]:
    """Simulate a crash in a stream's second micro-batch after its first write to each table."""
    crashed_tables_by_store = defaultdict(set)
    original_save = Store._save

    def save_and_crash_once(store: Store, table: tables.Table, *args):
        result = original_save(store, table, *args)
        if (
            count_committed_batches(store) == 1
            and table not in crashed_tables_by_store[store.root]
        ):
            crashed_tables_by_store[store.root].add(table)
            raise RuntimeError("simulated crash")
        return result

    monkeypatch.setattr(Store, "_save", save_and_crash_once)
    return crashed_tables_by_store


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_matches_batch_result_despite_duplicates_and_crashes(
    spark, awkward_dir, tmp_path, stores, crashes, side_by_side, name
):
    def check_stream(name: str) -> None:
        lake_dir = tmp_path / name
        lake_dir.mkdir()
        for table in tables.LAKE_TABLES:
            source, target = (
                Path(parent) / f"{table.name}.parquet"
                for parent in (awkward_dir, lake_dir)
            )
            if table in STREAM_SOURCES[name]:
                split_into_batch_files(
                    source, target, table, STREAM_SOURCES[name][table]
                )
            else:
                target.write_bytes(source.read_bytes())

        result_df = None
        while result_df is None:
            try:
                result_df = getattr(streams, name)(spark, str(lake_dir))
            except StreamingQueryException as exc:
                assert "simulated crash" in str(exc)

        store = stores[str(lake_dir)]
        assert crashes[store.root] and count_committed_batches(store) == NUM_BATCHES
        assert_same_rows(
            result_df, run_duckdb_query(awkward_dir, sql.load_statement(name))
        )

    side_by_side(check_stream)


def write_stream_files(store: Store, table: tables.Table, *batches: list[dict]) -> None:
    """Replace a lake table's file with a directory if needed, then add one file per batch in arrival order."""
    table_path = Path(store.lake.path(table))
    if table_path.is_file():
        table_path.rename(table_path.with_suffix(".single"))
        table_path.mkdir()
    for file_index, rows in enumerate(
        batches, start=len(list(table_path.iterdir())) + 1
    ):
        b.write_rows(table_path / f"{file_index}.parquet", table, rows)
        os.utime(table_path / f"{file_index}.parquet", (file_index, file_index))


def test_edits_with_same_timestamp_apply_in_id_order_across_batches(store_of):
    store = store_of(job_catalog=[b.job(7)])
    pause_request = b.make_console_request(
        2, "update", job_id=7, enabled=False, received_at=b.START
    )
    write_stream_files(
        store,
        tables.CONSOLE_REQUESTS,
        [pause_request],
        [b.make_console_request(1, "register", job_id=7, received_at=b.START)],
    )
    console.start_registry_edits(
        store.lake.stream(tables.CONSOLE_REQUESTS, 1), store
    ).awaitTermination()
    assert b.rows(console.registry_with_edit_counts(store)) == [
        (7, False, "1.1.0", 2, 0)
    ]


def test_next_batch_picks_up_updated_policy_and_ingested_runs(store_of, tmp_path):
    store = store_of(
        watched_jobs=[b.make_watched_job(1)],
        workspace_files=[b.make_source_file("/policies/current.yml", b.POLICY)],
    )
    write_stream_files(store, tables.JOB_RUNS, [b.run(1)])
    stream_df = ingestion.read_run_stream(store)
    query = feed.start_audit(
        stream_df,
        store,
        lambda: build_replay_analyzer(store),
        every=timedelta(seconds=1),
    )
    try:
        query.processAllAvailable()
        updated_files = [
            b.make_source_file(
                "/policies/current.yml", b.POLICY.replace("1.1.0", "2.0")
            )
        ]
        b.write_rows(
            Path(store.lake.path(tables.WORKSPACE_FILES)),
            tables.WORKSPACE_FILES,
            updated_files,
        )
        (tmp_path / "runs.json").write_text(
            json.dumps(b.run(2, end=b.timestamp_at(hours=1)), default=str)
        )
        ingestion.ingest_runs(store, str(tmp_path / "runs.json"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert b.rows(
        store.read(tables.RUN_REPORTS), "source_run_id", "policy_version"
    ) == [(1, "1.1.0"), (2, "2.0")]


def test_stream_with_trigger_interval_stays_active_after_first_batch(store_of):
    store = store_of(customer_events=[b.make_event(1, 7, 2.5)])
    query = totals.start_customer_values(
        store.lake.stream(tables.CUSTOMER_EVENTS), store, every=POLL_INTERVAL
    )
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(0.2)
        assert query.isActive
    finally:
        query.stop()
    assert b.rows(store.read(totals.CUSTOMER_VALUES), "customer_id", "ltv") == [
        (7, 2.5)
    ]
