"""Partitioned Parquet storage for the service's tables.

Writes are copy-on-write: they read the affected partitions, merge in the new rows, and rewrite those partitions to
a new directory, ``<table>/<batch>/part=<value>``. Reads use the latest committed version of each partition.
Unaffected partitions are neither read nor rewritten, and a crash leaves the table unchanged. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.operators import merges
from runaudit.operators.relational import lookup_join, with_membership_flag
from runaudit.session import hadoop_path, staging
from runaudit.sources.lake import Lake
from runaudit.sources.tables import LAKE_TABLES, SERVICE_TABLES, Table

# Reserved partitions: OPEN holds in-progress rows, and REST is the default for rows without a partition value.
OPEN, REST = "open", "rest"


class _Batch(NamedTuple):
    number: int
    step: str
    path: str


@dataclass(frozen=True)
class Store:
    """Reads and writes the tables under ``root``.

    Reading an ``inherited`` table returns the current ``lake`` rows, overridden by key with the rows written to
    the store. All other tables start empty.
    """

    spark: SparkSession
    root: str
    lake: Lake | None = None
    inherited: Collection[Table] = ()
    step: str = ""

    def once(self, step: str) -> Store:
        """Return a store scoped to a named step, making the step idempotent when retried after a crash.

        The step writes each table at most once and never reads its own writes. A retry therefore starts
        from the same state as the first attempt and skips writes that were already committed.
        """
        if not re.fullmatch(r"[A-Za-z0-9_-]+", step):
            raise ValueError(
                f"A step name takes only ASCII letters, digits, '_' and '-': {step!r}"
            )
        return replace(self, step=step)

    def as_lake(self) -> Lake:
        """Expose the store as a ``Lake``, so existing queries can read its tables instead of the source tables."""
        return _StoreBackedLake(self.spark, self.lake.folder, self)

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or is inherited from the lake."""
        return table in self.inherited or bool(self._batches(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot that later writes don't affect. ``partitions`` prunes stored rows, but not lake rows."""
        partition_paths = self._copies(table, partitions)
        stored_df = self._scan(table, partition_paths.values()).select(*table.columns)
        if table not in self.inherited:
            return stored_df
        lake_df = self.lake.read(table)
        if not (table.key and self._batches(table)):
            return lake_df.unionByName(stored_df)
        if table.newer:
            lake_times_df = lake_df.select(
                *table.key, F.col(table.newer).alias("_delivered")
            )
            stored_df = lookup_join(
                stored_df,
                lake_times_df,
                table.key,
                "left_anti",
                F.col("_delivered") > F.col(table.newer),
            )
        return merges.replace_by_key(
            lake_df, stored_df, self._replaced(table, stored_df), table.key
        )

    def open_rows(self, table: Table) -> DataFrame:
        """Return the in-progress rows, which a table with ``is_open`` partitions separately from its history."""
        return self.read(table, [OPEN, REST]).filter(table.is_open)

    def matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, pruning partitions if it includes the partition column."""
        return lookup_join(
            self._near(table, keys_df),
            keys_df.select(*table.key),
            table.key,
            "left_semi",
        )

    def missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Expects one row per key."""
        return (
            merges.find_new_rows(self._near(table, df), df, table.key)
            if self.exists(table)
            else df
        )

    def create(self, table: Table) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        if not self.exists(table):
            self.overwrite(table, table.empty(self.spark))

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite all stored rows. Like every write, this returns the input rows read back from storage."""
        return self._added(
            table,
            self._own(table)
            or self._save(table, _assign_partitions(table, df), self._copies(table)),
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows without checking for existing keys."""
        return self._merge(table, df, df.limit(0))

    def insert_missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert the rows whose key is not in the table yet. Expects one row per key."""
        return self.append(table, self.missing(table, df))

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert full rows, replacing any existing rows with the same key."""
        return self._merge(table, df, None)

    def upsert_columns(
        self, table: Table, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Insert rows with new keys. For existing keys, update only ``columns``, even where the new value is null."""
        return self.upsert(
            table,
            merges.apply_partial_upsert(self._near(table, df), df, table.key, columns),
        )

    def update(self, table: Table, updates_df: DataFrame) -> DataFrame:
        """Update matching rows with the columns of ``updates_df``. Unmatched keys are not inserted."""
        return self.upsert(
            table,
            merges.update_matched_rows(
                self._near(table, updates_df), updates_df, table.key
            ),
        )

    def replace_by_key(
        self, table: Table, df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Delete all rows matching the distinct ``keys_df``, even those with no replacement, and insert ``df``."""
        written_df = self._merge(table, df, keys_df)
        if table in self.inherited:
            self.upsert(_tombstone_table(table), keys_df)
        return written_df

    def superseded(self, table: Table) -> list[str]:
        """List directories with only stale versions. Delete them only when no job is running or due to resume."""
        current_paths = set(self._copies(table).values())
        live_batch_paths = {path.rpartition("/")[0] for path in current_paths}
        stale_paths = [
            path
            for _, path in self._all_copies(table, None)
            if path not in current_paths
        ]
        stale_batch_paths = [
            batch.path
            for batch in self._batches(table)[:-1]
            if batch.path not in live_batch_paths
        ]
        return stale_batch_paths + [
            path for path in stale_paths if path.rpartition("/")[0] in live_batch_paths
        ]

    def _near(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain rows matching ``keys_df``."""
        return self.read(
            table,
            _candidate_partitions(table, keys_df) if self._batches(table) else None,
        )

    def _replaced(self, table: Table, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(*table.key).union(self.read(_tombstone_table(table)))

    def _merge(
        self, table: Table, df: DataFrame, keys_df: DataFrame | None
    ) -> DataFrame:
        """Replace the stored rows matching ``keys_df`` with ``df``. If it is None, match on the keys of ``df``."""
        if committed_batch := self._own(table):
            return self._added(table, committed_batch)
        if table.is_open and table in self.inherited and table.partition in df.columns:
            df = self._beside_open_rows(table, df)
        if not self._batches(table):
            return self._added(
                table, self._save(table, _assign_partitions(table, df), ())
            )
        with staging(self.spark) as stage:
            df = stage(
                df.select(
                    *dict.fromkeys(
                        [*table.columns, *_key_and_partition_columns(table, df)]
                    )
                )
            )
            new_df, keys_df, partitions = (
                _assign_partitions(table, df),
                df if keys_df is None else keys_df,
                {REST},
            )
            if table.partition:
                candidates_df = self._scan(
                    table,
                    self._copies(table, _candidate_partitions(table, keys_df)).values(),
                )
                partitions = _collect_partitions(
                    lookup_join(
                        candidates_df,
                        keys_df.select(*table.key),
                        table.key,
                        "left_semi",
                    ).unionByName(new_df)
                )
            existing_df = self._scan(
                table, self._copies(table, partitions).values()
            ).withColumn("_added", F.lit(False))
            return self._added(
                table,
                self._save(
                    table,
                    merges.replace_by_key(existing_df, new_df, keys_df, table.key),
                    partitions,
                ),
            )

    def _beside_open_rows(self, table: Table, df: DataFrame) -> DataFrame:
        """Null the partition value of rows still open in the lake, so ``open_rows`` sees when they are closed."""
        flagged_df = with_membership_flag(
            df,
            self.lake.read(table).filter(table.is_open),
            list(table.key),
            "_delivered",
        )
        return flagged_df.withColumn(
            table.partition, F.when(~F.col("_delivered"), F.col(table.partition))
        )

    def _save(self, table: Table, df: DataFrame, partitions: Collection[str]) -> _Batch:
        """Write ``df`` as a new batch, with an empty version of any of the ``partitions`` that has no rows."""
        batch_number = (
            max((batch.number for batch in self._batches(table)), default=0) + 1
        )
        # The random suffix prevents a retry from colliding with the partial output of a failed attempt.
        path = f"{self.root}/{table.name}/{batch_number:08d}.{self.step}.{uuid.uuid4().hex[:8]}"
        for partition in partitions:
            file_system, partition_path = hadoop_path(
                self.spark, f"{path}/part={partition}"
            )
            file_system.mkdirs(partition_path)
        output_df = _repartition_for_write(table, df).withColumn("part", F.col("_part"))
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy("part").parquet(path, "append")
        return _Batch(batch_number, self.step, path)

    def _added(self, table: Table, batch: _Batch) -> DataFrame:
        written_partitions = self._list(f"{batch.path}/part=*")
        return (
            self._scan(table, [batch.path] if written_partitions else [])
            .filter("_added")
            .select(*table.columns)
        )

    def _batches(self, table: Table, own: bool = False) -> list[_Batch]:
        """List the batches committed by other steps, or by this step if ``own`` is set, oldest first."""
        names = [name for name, _ in self._list(f"{self.root}/{table.name}/*/_SUCCESS")]
        batches = [
            _Batch(
                int(name[:8]), name.split(".")[1], f"{self.root}/{table.name}/{name}"
            )
            for name in names
        ]
        return sorted(
            batch
            for batch in batches
            if own == (bool(self.step) and batch.step == self.step)
        )

    def _own(self, table: Table) -> _Batch | None:
        return next(iter(self._batches(table, own=True)), None)

    def _copies(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> dict[str, str]:
        """Map each partition to the path of its latest committed version."""
        return dict(self._all_copies(table, partitions))

    def _all_copies(
        self, table: Table, partitions: Collection[str] | None
    ) -> list[tuple[str, str]]:
        committed_paths = {batch.path for batch in self._batches(table)}
        partition_glob = "*" if partitions is None else "{" + ",".join(partitions) + "}"
        matches = sorted(
            self._list(f"{self.root}/{table.name}/*/part={partition_glob}")
        )
        paths = ((f"{self.root}/{table.name}/{batch}", part) for batch, part in matches)
        return [
            (part.removeprefix("part="), f"{batch}/{part}")
            for batch, part in paths
            if batch in committed_paths
        ]

    def _list(self, pattern: str) -> list[list[str]]:
        """Return the last two components of each path matching the glob pattern."""
        file_system, glob = hadoop_path(self.spark, pattern)
        return [
            status.getPath().toString().split("/")[-2:]
            for status in file_system.globStatus(glob) or []
        ]

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        storage_table = replace(table, ddl=f"{table.ddl}, _part string, _added boolean")
        return (
            self.spark.read.schema(storage_table.ddl).parquet(*paths)
            if paths
            else storage_table.empty(self.spark)
        )


@dataclass(frozen=True)
class _StoreBackedLake(Lake):
    store: Store

    def delivered(self) -> set[Table]:
        return {
            table
            for table in (*LAKE_TABLES, *SERVICE_TABLES)
            if self.store.exists(table)
        }

    def read(self, table: Table) -> DataFrame:
        return self.store.read(table)


def _tombstone_table(table: Table) -> Table:
    """Return the table that tracks the keys of replaced or deleted lake rows, since the lake is read-only."""
    ddl = ", ".join(
        f"{name} {table.schema[name].dataType.simpleString()}" for name in table.key
    )
    return Table(f"{table.name}_replaced", ddl, table.key)


def _key_and_partition_columns(table: Table, df: DataFrame) -> list[str]:
    return list(
        dict.fromkeys(
            name for name in (*table.key, table.partition) if name in df.columns
        )
    )


def _closed_partition(table: Table, df: DataFrame) -> Column:
    """Return the partition expression for rows that are no longer open."""
    if table.partition not in df.columns:
        return F.lit(REST)
    value = (
        F.pmod(F.xxhash64(table.partition), F.lit(table.shards))
        if table.shards
        else F.col(table.partition)
    )
    return F.coalesce(value.cast("string"), F.lit(REST))


def _assign_partitions(table: Table, df: DataFrame) -> DataFrame:
    partition = F.when(F.expr(table.is_open or "false"), OPEN).otherwise(
        _closed_partition(table, df)
    )
    typed_columns = [F.col(field.name).cast(field.dataType) for field in table.schema]
    return df.select(
        *typed_columns, partition.alias("_part"), F.lit(True).alias("_added")
    )


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance rows across the write tasks, each of which sorts its input in memory.

    A write may be skewed entirely to one shard. Spark would split it only by compressed size, a poor estimate of
    sort memory, so shards are also distributed by key. Small writes are still coalesced into one task.
    """
    if not table.partition:
        return df
    return df.hint("rebalance", "_part", *(table.key if table.shards else ()))


def _collect_partitions(df: DataFrame) -> set[str]:
    """Collect the distinct partition values. The result is small, bounded by the number of days or shards."""
    return {row._part for row in df.select("_part").distinct().collect()}


def _candidate_partitions(table: Table, keys_df: DataFrame) -> set[str] | None:
    """Return the partitions that may contain the keys, or None if ``keys_df`` lacks the partition column."""
    if table.partition not in keys_df.columns:
        return None
    return {
        OPEN,
        REST,
        *_collect_partitions(
            keys_df.select(_closed_partition(table, keys_df).alias("_part"))
        ),
    }
