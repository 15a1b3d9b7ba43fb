"""File I/O for reading run exports and source code and for publishing report documents."""

from __future__ import annotations

import base64
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from runaudit.functions.columns import bind_once
from runaudit.functions.documents import LOSSLESS_JSON_OPTIONS, parse_json_document
from runaudit.functions.text import trimmed
from runaudit.operators import reports
from runaudit.session import hadoop_path
from runaudit.sources.tables import JOB_RUNS, RUN_REPORTS, WORKSPACE_FILES

REQUIRED_RUN_FIELDS = ("run_id", "job_id", "listed_at")


def read_run_exports(spark: SparkSession, directory: str) -> DataFrame:
    """Parse each non-blank JSON line into ``run``, or return it as ``broken_line`` if it is malformed.

    A line that is truncated, has a type mismatch or lacks a required field never produces a partial run.
    """

    def extract_valid_run(document: Column) -> Column:
        is_valid = document["whole"] & document["damaged"].isNull()
        for field_name in REQUIRED_RUN_FIELDS:
            is_valid &= document["value"][field_name].isNotNull()
        return F.when(is_valid, document["value"])

    lines_df = spark.read.text(directory).where(trimmed("value") != "")
    parsed_df = lines_df.withColumn(
        "run",
        bind_once(
            parse_json_document("value", JOB_RUNS.schema.simpleString()),
            extract_valid_run,
        ),
    )
    return parsed_df.select(
        "run", F.when(F.isnull("run"), F.col("value")).alias("broken_line")
    )


def read_code_folder(
    spark: SparkSession, directory: str, ignored_names: Collection[str] = (".git",)
) -> DataFrame:
    """Recursively read files into workspace table rows, with paths relative to ``directory``.

    Only top-level entries in ``ignored_names`` are excluded. Spark's built-in readers would also skip empty
    files and names starting with a dot or an underscore, so the executors list and read files through Arrow.
    """
    file_system, jvm_path = hadoop_path(spark, directory)
    uri = file_system.makeQualified(jvm_path).toUri().toASCIIString()
    entries = [
        (entry.getPath().getName(),) for entry in file_system.listStatus(jvm_path)
    ]
    schema = to_arrow_schema(WORKSPACE_FILES.schema)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["path"].to_pylist()):
            entry = arrow_fs.get_file_info(f"{root}/{name}")
            file_infos = (
                [entry]
                if entry.is_file
                else arrow_fs.get_file_info(fs.FileSelector(entry.path, recursive=True))
            )
            paths = [
                info.path.removeprefix(root) for info in file_infos if info.is_file
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            row = {
                "source_path": path,
                "modified_at": arrow_fs.get_file_info(root + path).mtime,
            }
            try:
                with arrow_fs.open_input_file(root + path) as file:
                    row["content_base64"] = base64.b64encode(file.read()).decode()
            except OSError as exc:
                row["error"] = str(exc)
            yield pa.RecordBatch.from_pylist([row], schema)

    entries_df = spark.createDataFrame(entries, "path string").where(
        ~F.col("path").isin(*ignored_names)
    )
    return (
        entries_df.mapInArrow(list_files, "path string")
        .repartition("path")
        .mapInArrow(read_files, WORKSPACE_FILES.schema)
    )


@dataclass(frozen=True)
class ReportDocuments:
    """A JSON Lines dataset with one document per report, hash-partitioned by run ID so a lookup reads one shard."""

    spark: SparkSession
    folder: str
    shards: int = 16

    def publish(self, reports_df: DataFrame) -> None:
        """Write the documents. The directory must not exist yet, so readers never see a partial overwrite."""
        documents_df = reports.build_details(reports_df).withColumn(
            "shard", self._shard(F.col("source_run_id"))
        )
        documents_df.hint("rebalance", "shard").write.partitionBy("shard").options(
            **LOSSLESS_JSON_OPTIONS
        ).json(self.folder)

    def read(self) -> DataFrame:
        """Read all published documents."""
        return self._scan().drop("shard")

    def find(self, run_id: int) -> DataFrame:
        """Return the document for a run, or an empty DataFrame if there is none."""
        lookup_key = F.lit(run_id).cast("bigint")
        shard_df = self._scan().where(F.col("shard") == self._shard(lookup_key))
        return shard_df.where(F.col("source_run_id") == lookup_key).drop("shard")

    def _shard(self, run_id: Column) -> Column:
        return F.pmod(F.hash(run_id), F.lit(self.shards))

    def _scan(self) -> DataFrame:
        template_df = reports.build_details(RUN_REPORTS.empty(self.spark)).withColumn(
            "shard", F.lit(0)
        )
        return self.spark.read.schema(template_df.schema).json(self.folder)
