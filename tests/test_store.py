"""Tests for Store merge operations and crash recovery."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from runaudit.sources.tables import WATCHED_JOBS, WORKSPACE_FILES, Table
from tests import builders as b

NOTES = Table("notes", "id bigint, text string, author string", ("id",))
PARTITIONED_NOTES = replace(NOTES, partition="day", is_open="text = 'draft'")


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.ddl)


@pytest.fixture
def filled(store, notes):
    store.overwrite(NOTES, notes((1, "one", "ann"), (2, "two", "bob")))
    return store


def test_missing_table_reads_as_empty_and_create_preserves_existing_rows(store, notes):
    assert not store.exists(NOTES) and b.rows(store.read(NOTES)) == []
    store.create(NOTES)
    assert store.exists(NOTES) and store.read(NOTES).schema == NOTES.schema
    store.append(NOTES, notes((1, "one", "ann"), (1, "one", "ann")))
    store.create(NOTES)
    assert b.rows(store.read(NOTES), "id") == [1, 1]


def test_insert_missing_skips_existing_keys(filled, notes):
    inserted_df = filled.insert_missing(
        NOTES, notes((2, "other", "cy"), (3, "three", "cy"))
    )
    assert b.rows(inserted_df, "id") == [3]
    assert b.rows(filled.read(NOTES), "id", "text") == [
        (1, "one"),
        (2, "two"),
        (3, "three"),
    ]


def test_upsert_keeps_latest_write_including_null_keys(filled, notes):
    filled.upsert(NOTES, notes((2, "second", "cy"), (None, "nobody", "cy")))
    filled.upsert(NOTES, notes((2, "third", None), (None, "no one", "cy")))
    assert b.rows(filled.read(NOTES)) == [
        (None, "no one", "cy"),
        (1, "one", "ann"),
        (2, "third", None),
    ]


def test_upsert_columns_can_set_null_and_preserves_other_columns(filled, notes):
    filled.upsert(NOTES, notes((2, "two", None)))
    filled.upsert_columns(
        NOTES, notes((1, None, "cy"), (2, "new", "cy"), (3, "three", "cy")), ["text"]
    )
    assert b.rows(filled.read(NOTES)) == [
        (1, None, "ann"),
        (2, "new", None),
        (3, "three", "cy"),
    ]


def test_update_ignores_unmatched_keys(filled, notes):
    filled.update(NOTES, notes((1, "uno", None), (9, "nine", None)).drop("author"))
    assert b.rows(filled.read(NOTES)) == [(1, "uno", "ann"), (2, "two", "bob")]


def test_replace_by_key_is_idempotent_and_deletes_keys_without_new_rows(filled, notes):
    filled.append(NOTES, notes((3, "three", "cy")))
    for _ in range(2):
        filled.replace_by_key(
            NOTES, notes((1, "a", "cy"), (1, "b", "cy")), filled.spark.range(1, 3)
        )
    assert b.rows(filled.read(NOTES), "id", "text") == [
        (1, "a"),
        (1, "b"),
        (3, "three"),
    ]


def test_read_returns_snapshot_isolated_from_later_writes(filled, notes):
    snapshot_df = filled.read(NOTES)
    filled.overwrite(NOTES, snapshot_df.filter("id = 1"))
    assert (b.rows(snapshot_df, "id"), b.rows(filled.read(NOTES), "id")) == (
        [1, 2],
        [1],
    )


def test_failed_write_leaves_table_unchanged(filled, notes):
    failing_df = notes((1, "uno", "cy"), (2, "dos", "cy")).withColumn(
        "text", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException, match="disk full"):
        filled.upsert(NOTES, failing_df)
    assert b.rows(filled.read(NOTES), "text") == ["one", "two"]
    filled.upsert(NOTES, notes((1, "uno", "cy")))
    assert b.rows(filled.read(NOTES), "text") == ["two", "uno"]


def test_retried_step_reads_same_snapshot_and_writes_once(filled):
    for _ in range(2):
        step_store = filled.once("batch-7")
        assert b.rows(step_store.read(NOTES), "id") == [1, 2]
        assert b.rows(
            step_store.append(
                NOTES, step_store.read(NOTES).withColumn("id", F.col("id") + 10)
            ),
            "id",
        ) == [11, 12]
    assert b.rows(filled.read(NOTES), "id") == [1, 2, 11, 12]
    with pytest.raises(ValueError, match="step name"):
        filled.once("../other")


def test_read_scans_single_version_after_multiple_writes(filled, notes):
    for version in range(5):
        filled.once(f"step-{version}").upsert(
            NOTES, notes((1, f"version {version}", "cy"))
        )
    assert b.rows(filled.read(NOTES), "text") == ["two", "version 4"]
    assert b.rows(filled.once("step-4").read(NOTES), "text") == ["two", "version 3"]
    assert len({Path(file).parent for file in filled.read(NOTES).inputFiles()}) == 1
    assert len(filled.superseded(NOTES)) == 5


def test_incremental_batch_does_not_read_or_rewrite_historical_partitions(store):
    def make_dated_notes(*rows):
        return store.spark.createDataFrame(list(rows), f"{NOTES.ddl}, day string")

    store.upsert(
        PARTITIONED_NOTES,
        make_dated_notes(
            (1, "old", "ann", "monday"),
            (2, "new", "ann", "friday"),
            (3, "draft", "ann", "friday"),
        ),
    )
    (historical_file,) = Path(store.root).glob("notes/*/part=monday/*.parquet")
    original_bytes = historical_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    historical_file.write_bytes(b"x" * len(original_bytes))

    store.insert_missing(
        PARTITIONED_NOTES,
        make_dated_notes((2, "again", "bob", "friday"), (4, "draft", "bob", "friday")),
    )
    store.upsert(PARTITIONED_NOTES, make_dated_notes((3, "done", "bob", "friday")))
    store.replace_by_key(
        PARTITIONED_NOTES,
        make_dated_notes(),
        make_dated_notes((2, None, None, "friday")),
    )
    assert b.rows(store.open_rows(PARTITIONED_NOTES), "id") == [4]
    assert b.rows(
        store.matching(PARTITIONED_NOTES, make_dated_notes((3, None, None, "friday"))),
        "text",
    ) == ["done"]

    historical_file.write_bytes(original_bytes)
    assert list(Path(store.root).glob("notes/*/part=monday/*.parquet")) == [
        historical_file
    ]
    store.update(
        PARTITIONED_NOTES,
        make_dated_notes((4, "done", "cy", None), (1, "older", "cy", None)).drop("day"),
    )
    assert b.rows(store.read(PARTITIONED_NOTES), "id", "text") == [
        (1, "older"),
        (3, "done"),
        (4, "done"),
    ]
    assert store.open_rows(PARTITIONED_NOTES).isEmpty()


def test_new_lake_rows_are_visible_after_many_store_writes(store_of):
    store = store_of(watched_jobs=[b.make_watched_job(1)])
    store.overwrite(
        WATCHED_JOBS, store.read(WATCHED_JOBS).withColumn("enabled", F.lit(False))
    )
    (first_version_dir,) = Path(store.root, "watched_jobs").iterdir()
    for version in range(2, 71):
        shutil.copytree(
            first_version_dir, first_version_dir.with_name(f"{version:08d}..copy")
        )
    store.upsert(WATCHED_JOBS, store.read(WATCHED_JOBS))
    b.write_rows(
        Path(store.lake.path(WATCHED_JOBS)),
        WATCHED_JOBS,
        [b.make_watched_job(1), b.make_watched_job(2)],
    )
    assert b.rows(store.read(WATCHED_JOBS), "job_id", "enabled") == [
        (1, False),
        (2, True),
    ]


def test_newer_workspace_file_in_lake_supersedes_stored_version(store_of):
    store = store_of(
        workspace_files=[
            b.make_source_file(path, "delivered", modified_at=b.START)
            for path in ("/a", "/b")
        ]
    )
    store.overwrite(
        WORKSPACE_FILES,
        store.read(WORKSPACE_FILES).withColumn("error", F.lit("stored")),
    )
    files = [
        b.make_source_file("/a", "", modified_at=b.START),
        b.make_source_file("/b", "", modified_at=b.NOW),
        b.make_source_file("/c", ""),
    ]
    b.write_rows(Path(store.lake.path(WORKSPACE_FILES)), WORKSPACE_FILES, files)
    assert b.rows(store.read(WORKSPACE_FILES), "source_path", "error") == [
        ("/a", "stored"),
        ("/b", None),
        ("/c", None),
    ]


def test_updating_inherited_table_stores_only_changed_rows_and_leaves_lake_unchanged(
    store_of,
):
    store = store_of(watched_jobs=[b.make_watched_job(1), b.make_watched_job(2)])
    store.update(
        WATCHED_JOBS,
        store.spark.createDataFrame([(2, False)], "job_id bigint, enabled boolean"),
    )
    assert b.rows(store.read(WATCHED_JOBS), "job_id", "enabled") == [
        (1, True),
        (2, False),
    ]
    assert b.rows(store.lake.watched_jobs, "enabled") == [True, True]
    assert store.spark.read.parquet(f"{store.root}/watched_jobs/*").count() == 1
