"""Load exported run records and source files into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import utc_date
from runaudit.functions.columns import named, compact_array
from runaudit.functions.text import sha256_hex
from runaudit.operators.relational import lookup_join, top_per_key
from runaudit.operators.runs import is_finished, extract_scenario
from runaudit.session import run_concurrently, hadoop_path, staging
from runaudit.sources.exports import read_code_folder, read_run_exports
from runaudit.sources.store import Store
from runaudit.sources.tables import (
    END_DATE,
    JOB_RUNS,
    NUM_SHARDS,
    WORKSPACE_FILES,
    Table,
)

MALFORMED_LINES = Table(
    "broken_export_lines",
    "line_hash string, broken_line string",
    ("line_hash",),
    "line_hash",
    NUM_SHARDS,
)


def _ingested_runs_path(store: Store) -> str:
    return f"{store.root}/ingested_runs"


def ingest_runs(store: Store, export_folder: str) -> None:
    """Ingest new runs and quarantine malformed lines. Reloading a file is idempotent.

    An unfinished run is replaced by a later record. New records are appended to the run stream before
    the upsert, so a crash can duplicate a record in the stream but cannot lose it.
    """

    def upsert_runs(records: DataFrame) -> None:
        end_date = F.when(is_finished(), utc_date(F.timestamp_millis("end_ms")))
        latest_records = top_per_key(
            records, ["run_id"], [F.desc("listed_at")]
        ).withColumn(END_DATE, end_date)
        # Without an end date, partitions can't be pruned: a later record of the run could be in any of them.
        cross_partition_matches = store.matching(
            JOB_RUNS, latest_records.filter(F.isnull(END_DATE)).drop(END_DATE)
        )
        existing_runs = store.matching(JOB_RUNS, latest_records).union(
            cross_partition_matches
        )
        existing_runs = existing_runs.select(
            "run_id", *named(final=is_finished(), known_at="listed_at")
        )
        new_records = stage(
            lookup_join(
                latest_records,
                existing_runs,
                "run_id",
                "left_anti",
                F.expr("final OR known_at >= listed_at"),
            )
        )
        new_records.write.parquet(_ingested_runs_path(store), "append")
        store.upsert(JOB_RUNS, new_records)

    with staging(store.spark) as stage:
        parsed_lines = stage(read_run_exports(store.spark, export_folder))
        malformed_lines = (
            parsed_lines.filter(F.isnotnull("broken_line"))
            .select("broken_line")
            .distinct()
        )
        run_concurrently(
            store.spark,
            lambda: store.insert_missing(
                MALFORMED_LINES,
                malformed_lines.withColumn("line_hash", sha256_hex("broken_line")),
            ),
            lambda: upsert_runs(
                parsed_lines.filter(F.isnotnull("run")).select("run.*")
            ),
        )


def read_run_stream(store: Store, files_per_batch: int | None = None) -> DataFrame:
    """Return a stream of the run records delivered to the lake and those loaded by ``ingest_runs``."""
    file_system, folder = hadoop_path(store.spark, _ingested_runs_path(store))
    file_system.mkdirs(folder)
    ingested_runs = store.spark.readStream.schema(JOB_RUNS.ddl).parquet(
        _ingested_runs_path(store)
    )
    return store.lake.stream(JOB_RUNS, files_per_batch).unionByName(ingested_runs)


def ingest_code(store: Store, folder: str) -> None:
    """Overwrite the ingested task sources and policies with the current contents of ``folder``.

    Files delivered to the lake remain visible. If a path exists in both, the most recently modified file is used.
    """
    store.overwrite(WORKSPACE_FILES, read_code_folder(store.spark, folder))


def summarize_stored_runs(store: Store) -> DataFrame:
    """Summarize the stored runs, replacing the parameter and task arrays with their counts."""
    return store.read(JOB_RUNS).select(
        "run_id",
        "job_id",
        "start_ms",
        "end_ms",
        "life_cycle_state",
        "result_state",
        "state_message",
        "listed_at",
        *named(
            parameter_count=F.size(compact_array("parameters")),
            task_count=F.size(compact_array("tasks")),
            scenario=extract_scenario("parameters"),
        ),
    )
