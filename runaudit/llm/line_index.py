"""Remove boilerplate lines using an incrementally built index.

The index tracks the document frequency of each line. Like an LSM tree, it consists of sorted runs, each a Parquet
table bucketed and sorted by line hash. A sort-merge anti join filters known boilerplate out of each new batch, and
the remaining lines are written as a new run. Once a level has enough runs, they are compacted into a single run at
the next level. Historical data is therefore never shuffled, and is rewritten only a logarithmic number of times.

Text is split on line feeds. Lines are normalised by trimming ASCII whitespace and lower-casing A-Z.
Blank lines are never treated as boilerplate.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm import frames
from runaudit.llm.frames import (
    DOCUMENT_KEY,
    join_annotations,
    select_corpus_columns,
    bind_once,
    stored,
)
from runaudit.llm.hashing import slice_batches
from runaudit.operators.relational import lookup_join
from runaudit.session import hadoop_path, new_scratch_path, staging


class IndexSegment(NamedTuple):
    """Metadata for one sorted run, covering batches ``first`` to ``last``. ``name`` encodes all other fields."""

    first: int
    last: int
    level: int
    buckets: int
    name: str


@dataclass(frozen=True)
class LineIndex:
    """A line frequency index stored under ``folder``. Concurrent writers are not supported.

    A line is boilerplate once it appears in ``min_documents`` documents. Counting stops at that threshold, so an
    existing index can't be reused with a higher one. A level is compacted when it reaches ``fanout`` runs. A new
    index uses the session's shuffle partition count as its bucket count.
    """

    spark: SparkSession
    folder: str
    min_documents: int = 10
    fanout: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.min_documents < 1:
            raise ValueError("fanout must be at least 2, and min_documents at least 1")

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Index the lines of new documents. Batch ids must increase; retrying a batch after a crash is idempotent."""
        self.add_lines(line_hashes(docs), batch_id)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove currently known boilerplate lines from ``text`` and rejoin the rest with line feeds.

        Adds ``n_lines`` (the original line count) and ``dropped_lines`` (zero-based line numbers). A null or empty
        text counts as one blank line and is left unchanged.
        """
        return self.clean_lines(docs, line_hashes(docs))

    def add_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Like ``add``, but takes the output of ``line_hashes``."""
        runs = self.runs()
        if all(run.last < batch_id for run in runs):
            n_buckets = (
                runs[0].buckets
                if runs
                else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
            counts = (
                lines.select("hash", *DOCUMENT_KEY)
                .distinct()
                .groupBy("hash")
                .agg(F.count("*").alias("documents"))
            )
            with self.merged(runs) as indexed_counts:
                new_counts = counts.join(
                    self._boilerplate(indexed_counts).hint("merge"), "hash", "left_anti"
                )
                self._write(new_counts, batch_id, batch_id, 0, n_buckets)
        self._compact()

    def clean_lines(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Like ``clean``, but reuses the precomputed ``line_hashes`` of the documents."""
        with self.merged(self.runs()) as indexed_counts:
            dropped = lookup_join(
                lines, self._boilerplate(indexed_counts), "hash", "left_semi"
            ).groupBy(*DOCUMENT_KEY)
            dropped_lines = stored(
                dropped.agg(F.sort_array(F.collect_set("line")).alias("dropped_lines"))
            )

        def rebuild_text(text_lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), "dropped_lines"
            )
            return F.array_join(
                F.transform(retained_indices, lambda i: text_lines[i]), "\n"
            )

        split_text = F.split(frames.text(), "\n")
        output_columns = {
            "text": F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(
                bind_once(split_text, rebuild_text)
            ),
            "n_lines": F.size(split_text).cast("long"),
            "dropped_lines": F.coalesce("dropped_lines", F.array()),
        }
        return join_annotations(docs, dropped_lines).withColumns(output_columns)

    @contextmanager
    def merged(self, runs: list[IndexSegment]) -> Iterator[DataFrame]:
        """Yield the ``documents`` count per line ``hash``, summed across runs. Only valid inside the ``with`` block.

        The runs are registered as partitions of one table so that they merge bucket by bucket. A union would not
        work: Spark 4.1 treats a union of bucketed scans as bucketed, but does not read it that way.
        """
        if not runs:
            yield self.spark.range(0).select(
                F.lit(b"").alias("hash"), F.col("id").alias("documents")
            )
            return
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (hash binary, documents long, run string) USING parquet PARTITIONED BY (run) "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {runs[0].buckets} BUCKETS LOCATION '{location}'"
            )
            self.spark.sql(
                f"ALTER TABLE {table} ADD "
                + " ".join(f"PARTITION (run = '{run.name}')" for run in runs)
            )
            yield self.spark.table(table).groupBy("hash").agg(
                F.sum("documents").alias("documents")
            )

    def runs(self) -> list[IndexSegment]:
        """Return the active runs, oldest first."""
        committed_runs = self._written()
        return [
            run
            for run in committed_runs
            if not any(_supersedes(other, run) for other in committed_runs)
        ]

    def superseded(self) -> list[IndexSegment]:
        """Return the runs replaced by compaction. They are never read again, so their folders can be deleted."""
        return sorted(set(self._written()) - set(self.runs()))

    def _compact(self) -> None:
        level = 0
        while any(run.level >= level for run in self.runs()):
            level_runs = [run for run in self.runs() if run.level == level]
            if len(level_runs) >= self.fanout:
                with self.merged(level_runs) as counts:
                    self._write(
                        counts,
                        level_runs[0].first,
                        level_runs[-1].last,
                        level + 1,
                        level_runs[0].buckets,
                    )
            level += 1

    def _boilerplate(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("documents") >= self.min_documents).select("hash")

    def _written(self) -> list[IndexSegment]:
        file_system, marker_glob = hadoop_path(
            self.spark, f"{self.folder}/run=*/_SUCCESS"
        )
        folders = [
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(marker_glob) or []
        ]
        names = [folder.removeprefix("run=") for folder in folders]
        return sorted(
            IndexSegment(*map(int, name.split("_")[:4]), name) for name in names
        )

    def _write(
        self,
        counts: DataFrame,
        first_batch: int,
        last_batch: int,
        level: int,
        n_buckets: int,
    ) -> None:
        # The random suffix prevents a retry from colliding with partial output from a failed attempt.
        path = f"{self.folder}/run={first_batch}_{last_batch}_{level}_{n_buckets}_{uuid.uuid4().hex[:8]}"
        writer = (
            counts.repartition(n_buckets, "hash")
            .write.bucketBy(n_buckets, "hash")
            .sortBy("hash")
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=path)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only supports bucketing through its catalog. Dropping an external table preserves its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def remove_boilerplate(
    docs: DataFrame, min_documents: int = 10, n_batches: int = 4
) -> DataFrame:
    """Index the full corpus, then remove each boilerplate line from every document that contains it.

    Indexing in ``n_batches`` batches bounds the size of each shuffle without affecting the result. See
    ``LineIndex.clean`` for the added columns, which overwrite existing columns of the same name. Texts are not
    truncated. Rows with the same id (including null) and text count as one document, but all are returned.
    Empty input produces empty output.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_scratch_path(spark, "line-index"), min_documents)
    with staging(spark) as stage:
        lines = stage(
            line_hashes(docs).withColumn(
                "batch", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(n_batches))
            )
        )
        for batch_id in range(n_batches):
            index.add_lines(lines.filter(F.col("batch") == batch_id), batch_id)
        return index.clean_lines(docs, lines)


def line_hashes(docs: DataFrame) -> DataFrame:
    """Return the document key, ``line`` number and 128-bit ``hash`` of every non-blank line."""

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, line_numbers, hashes = [], [], []
            for row_idx, text in enumerate(
                batch["text"].cast(pa.large_binary()).to_pylist()
            ):
                for line_number, line in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if line:
                        row_indices.append(row_idx)
                        line_numbers.append(line_number)
                        hashes.append(xxhash.xxh3_128_digest(line))
            key_columns = {
                name: batch[name].take(np.array(row_indices, np.int64))
                for name in DOCUMENT_KEY
            }
            line_columns = {
                "line": pa.array(line_numbers, pa.int32()),
                "hash": pa.array(hashes, pa.binary()),
            }
            yield pa.record_batch(key_columns | line_columns)

    return select_corpus_columns(docs).mapInArrow(
        hash_lines, "doc_id long, version long, line int, hash binary"
    )


def _supersedes(run: IndexSegment, other: IndexSegment) -> bool:
    return (
        run.level > other.level and run.first <= other.first and other.last <= run.last
    )
