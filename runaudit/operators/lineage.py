"""Trace data lineage between jobs. A job is upstream of another if it writes a table that the other reads.

Traversals go from job to table to job and never materialize job-to-job edges, which would require the
Cartesian product of each table's writers and readers.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import DAY, to_micros, micros_between
from runaudit.functions.columns import named, compact_array
from runaudit.operators.cursors import get_active_job_ids
from runaudit.operators.ordered import last_non_null, with_preceding
from runaudit.operators.relational import lookup_join, union_all, with_membership_flag
from runaudit.operators.reports import CREATION_ORDER
from runaudit.session import materialize

# Approximate chunk size for a table's readers. Spreads high-fan-out tables across tasks to avoid skew.
READERS_PER_GROUP = 256


def _normalize_table_names(column: str) -> Column:
    return F.array_distinct(
        F.transform(compact_array(column), lambda name: F.lower(name))
    )


def get_job_tables(catalog: DataFrame) -> DataFrame:
    """Return the distinct, lowercased table names that each job ``reads`` and ``writes``."""
    return catalog.select(
        "job_id",
        *named(
            reads=_normalize_table_names("input_tables"),
            writes=_normalize_table_names("output_tables"),
        ),
    )


def _chunk_targets_by_table(edges: DataFrame) -> DataFrame:
    """Collect the distinct ``target`` values of each ``table`` into arrays of bounded size."""
    edges = edges.distinct()
    chunk_counts = edges.groupBy("table").agg(
        F.ceil(F.count("*") / READERS_PER_GROUP).alias("groups")
    )
    grouped = lookup_join(edges, chunk_counts, "table").groupBy(
        "table", F.pmod(F.xxhash64("target"), "groups").alias("group")
    )
    return grouped.agg(F.collect_list("target").alias("targets"))


def _expand_targets(tables: DataFrame, target_chunks: DataFrame) -> DataFrame:
    """Expand each ``origin``'s tables to one row per ``target``, repartitioning before the explode."""
    num_partitions = int(tables.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = lookup_join(tables, target_chunks, "table", "inner").repartition(
        num_partitions, "origin", "table", "group"
    )
    return repartitioned.select("origin", "hops", F.explode("targets").alias("target"))


def downstream(origins: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return every job downstream of the tables in an ``origin``'s ``writes``, with the minimum ``hops``.

    Runs a breadth-first search over the tables from all origins at once. Each iteration materializes and expands
    only the tables not yet visited from an origin, so cycles and chains of any length are supported.
    """
    job_inputs = jobs.select(F.explode("reads").alias("table"), "job_id", "writes")
    table_edges = materialize(
        _chunk_targets_by_table(
            job_inputs.select("table", F.explode("writes").alias("target"))
        )
    )
    frontiers = [
        materialize(
            origins.select(
                "origin", F.explode("writes").alias("table"), F.lit(1).alias("hops")
            )
        )
    ]
    while not frontiers[-1].isEmpty():
        next_tables = _expand_targets(frontiers[-1], table_edges).select(
            "origin", *named(table="target", hops=F.col("hops") + 1)
        )
        distances = (
            union_all([*frontiers, next_tables])
            .groupBy("origin", "table")
            .agg(F.min("hops").alias("hops"))
        )
        frontiers.append(materialize(distances.filter(F.col("hops") > len(frontiers))))
    readers = _expand_targets(
        union_all(frontiers),
        _chunk_targets_by_table(
            job_inputs.select("table", F.col("job_id").alias("target"))
        ),
    )
    return readers.groupBy("origin", F.col("target").alias("job_id")).agg(
        F.min("hops").alias("hops")
    )


def find_impacted_jobs(
    catalog: DataFrame, reports: DataFrame, watched: DataFrame
) -> DataFrame:
    """Pair each job whose latest report failed with every other job that may have consumed its data."""
    latest_verdicts = reports.groupBy(F.col("source_job_id").alias("job_id")).agg(
        F.max_by("verdict", F.struct(*CREATION_ORDER)).alias("verdict")
    )
    jobs = get_job_tables(catalog)
    failing_jobs = jobs.join(
        latest_verdicts.filter(F.col("verdict") == "FAIL"), "job_id", "left_semi"
    )
    downstream_jobs = downstream(
        failing_jobs.withColumnRenamed("job_id", "origin"), jobs
    ).filter(F.col("origin") != F.col("job_id"))
    affected_jobs = with_membership_flag(
        downstream_jobs, get_active_job_ids(watched), "job_id", "affected_is_active"
    )
    return affected_jobs.withColumnsRenamed(
        {"origin": "failing_job_id", "job_id": "affected_job_id"}
    )


def find_unwatched_upstream_jobs(catalog: DataFrame, watched: DataFrame) -> DataFrame:
    """Return unaudited jobs that are upstream of audited jobs.

    Jobs that write the same tables, ignoring tables with no readers, have the same downstream jobs. Only one
    representative of each such group is traversed.
    """
    jobs = get_job_tables(catalog)
    active_job_ids = get_active_job_ids(watched)
    outputs = jobs.join(active_job_ids, "job_id", "left_anti").select(
        "job_id", F.explode("writes").alias("table")
    )
    consumed_outputs = lookup_join(
        outputs,
        jobs.select(F.explode("reads").alias("table")).distinct(),
        "table",
        "left_semi",
    )
    unwatched = materialize(
        consumed_outputs.groupBy("job_id").agg(
            F.sort_array(F.collect_list("table")).alias("writes")
        )
    )
    origins = unwatched.groupBy("writes").agg(F.min("job_id").alias("origin"))
    active_downstream = lookup_join(
        downstream(origins, jobs), active_job_ids, "job_id", "left_semi"
    )
    downstream_stats = active_downstream.groupBy("origin").agg(
        *named(active_downstream=F.count("*"), min_hops=F.min("hops"))
    )
    return lookup_join(
        unwatched, origins.join(downstream_stats, "origin"), "writes", "inner"
    ).drop("writes", "origin")


def _find_direct_causes(
    failures: DataFrame, jobs: DataFrame, lookback: timedelta
) -> DataFrame:
    """Match each failure to the latest earlier failure, if any, of another job that writes one of its inputs."""
    failures_with_tables = lookup_join(failures, jobs, "job_id", "inner")
    # On timestamp ties, reads sort before writes so that they only match strictly earlier writers.
    accesses = union_all(
        failures_with_tables.select(
            *failures.columns,
            F.explode(tables_col).alias("table"),
            F.lit(tables_col == "writes").alias("wrote"),
        )
        for tables_col in ("reads", "writes")
    )
    order = ["end_time", "wrote", "run_id"]
    writer = F.when(F.col("wrote"), F.struct("end_time", "run_id", "job_id"))
    other_job_writer = F.when(
        F.col("last_writer.job_id") != F.col("job_id"), F.col("last_writer")
    )

    # A job may read its own output. In that case, use the last writer before its own consecutive writes.
    accesses_with_writers = with_preceding(
        materialize(accesses), ["table"], order, last_writer=last_non_null(writer)
    )
    accesses_with_writers = with_preceding(
        materialize(accesses_with_writers),
        ["table"],
        order,
        writer_before=last_non_null(F.when(F.col("wrote"), other_job_writer)),
    )
    reads = accesses_with_writers.filter(~F.col("wrote")).withColumn(
        "cause", F.coalesce(other_job_writer, "writer_before")
    )
    recent_causes = reads.filter(
        micros_between("cause.end_time", "end_time") <= to_micros(lookback)
    )
    return recent_causes.groupBy("run_id").agg(F.max("cause").alias("cause"))


def find_root_causes(
    failed_runs: DataFrame, catalog: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Trace each failed run through upstream failures to its root cause.

    Uses pointer jumping: each pass replaces a run's ancestor with that ancestor's, so depth n takes log2(n) passes.
    """
    failures = failed_runs.filter(F.col("end_ms") > 0).select(
        "run_id", "job_id", "end_time"
    )
    has_cause = F.isnotnull("cause")
    chains = failures.join(
        _find_direct_causes(failures, get_job_tables(catalog), lookback),
        "run_id",
        "left",
    ).select(
        "run_id",
        "job_id",
        *named(
            cause_run_id="cause.run_id",
            root_run_id=F.coalesce("cause.run_id", "run_id"),
            root_job_id=F.coalesce("cause.job_id", "job_id"),
            depth=has_cause.cast("int"),
            climbing=has_cause,
        ),
    )
    chains = materialize(chains)
    while not chains.filter("climbing").isEmpty():
        ancestor = F.struct("root_run_id", "root_job_id", "depth", "climbing").alias(
            "above"
        )
        updated_chains = lookup_join(
            chains,
            chains.select(F.col("run_id").alias("root_run_id"), ancestor),
            "root_run_id",
        ).withColumns(
            {
                "root_run_id": F.col("above.root_run_id"),
                "root_job_id": F.col("above.root_job_id"),
                "depth": F.col("depth") + F.col("above.depth"),
                "climbing": F.col("above.climbing"),
            }
        )
        chains = materialize(updated_chains.drop("above"))
    return chains.drop("climbing")
