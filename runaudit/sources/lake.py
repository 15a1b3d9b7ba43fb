"""Batch and streaming readers for the lake's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from runaudit.session import hadoop_path
from runaudit.sources import tables
from runaudit.sources.tables import Table

CATALOG_PREFIX = "catalog:"


def _table_property(table: Table) -> property:
    return property(lambda lake: lake.read(table), doc=f"The rows of {table.name}.")


@dataclass(frozen=True)
class Lake:
    """Read-only access to a directory of tables, each stored as a ``<name>.parquet`` file or directory.

    Pass ``catalog:<schema>`` as ``folder`` to read that schema's tables from the Spark catalog instead.
    """

    spark: SparkSession
    folder: str

    job_runs = _table_property(tables.JOB_RUNS)
    job_catalog = _table_property(tables.JOB_CATALOG)
    run_timeline = _table_property(tables.RUN_TIMELINE)
    workspace_files = _table_property(tables.WORKSPACE_FILES)
    model_calls = _table_property(tables.MODEL_CALLS)
    console_requests = _table_property(tables.CONSOLE_REQUESTS)
    failure_notes = _table_property(tables.FAILURE_NOTES)
    customer_events = _table_property(tables.CUSTOMER_EVENTS)
    customer_ltv = _table_property(tables.CUSTOMER_LTV)
    watched_jobs = _table_property(tables.WATCHED_JOBS)
    watcher_state = _table_property(tables.WATCHER_STATE)
    analysis_requests = _table_property(tables.ANALYSIS_REQUESTS)
    run_reports = _table_property(tables.RUN_REPORTS)

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def delivered(self) -> set[Table]:
        """Return the declared tables that exist in the lake."""
        if self._schema:
            return {table for table in tables.LAKE_TABLES if self._holds(table.name)}
        file_system, jvm_path = hadoop_path(self.spark, self.folder)
        if not file_system.exists(jvm_path):
            raise ValueError(f"There is no folder of tables at {self.folder!r}")
        names = {
            entry.getPath().getName() for entry in file_system.listStatus(jvm_path)
        }
        return {
            table for table in tables.LAKE_TABLES if f"{table.name}.parquet" in names
        }

    def read(self, table: Table) -> DataFrame:
        """Scan a table with its declared schema."""
        if self._schema:
            return self.named(table.name).to(table.schema)
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def named(self, name: str) -> DataFrame:
        """Read a table name or Parquet path with its stored schema, preferring lake tables to catalog tables."""
        if "/" in name:
            return self.spark.read.parquet(name)
        if "." in name or not self._holds(name):
            return self.spark.table(name)
        if self._schema:
            return self.spark.table(f"{self._schema}.{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(
        self, table: Table, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read a table as a stream, processing its files in the order they were written."""
        reader = self.spark.readStream
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self._schema:
            return reader.table(f"{self._schema}.{table.name}").to(table.schema)
        # The streaming file source rejects a path to a single file, but accepts a glob matching only that file.
        return reader.schema(table.ddl).parquet(
            f"{self.folder}/{{{table.name}.parquet}}"
        )

    @property
    def _schema(self) -> str | None:
        return (
            self.folder.removeprefix(CATALOG_PREFIX)
            if self.folder.startswith(CATALOG_PREFIX)
            else None
        )

    def _holds(self, name: str) -> bool:
        if self._schema:
            return self.spark.catalog.tableExists(f"{self._schema}.{name}")
        file_system, jvm_path = hadoop_path(self.spark, f"{self.folder}/{name}.parquet")
        return file_system.exists(jvm_path)


# Input to a built-in query: a directory path or a ``Lake``, such as one returned by ``Store.as_lake``.
LakeSource = str | Lake


def open_lake(spark: SparkSession, source: LakeSource) -> Lake:
    """Return ``source`` if it is already a ``Lake``, otherwise open the lake at that location."""
    return source if isinstance(source, Lake) else Lake(spark, str(source))
