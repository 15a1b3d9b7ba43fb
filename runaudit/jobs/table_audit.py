"""Run data quality checks on arbitrary tables, independently of a job run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import named
from runaudit.jobs.analyzer import load_target_tables
from runaudit.operators import quality
from runaudit.operators.relational import union_all
from runaudit.operators.targets import Target
from runaudit.session import materialize, run_concurrently
from runaudit.sources.store import Store
from runaudit.sources.tables import QUALITY_METRICS, NUM_SHARDS, Table

TABLE_METRICS = Table(
    "table_metrics",
    f"table_name string, {QUALITY_METRICS.ddl}",
    ("table_name", "source_run_id"),
    "table_name",
    NUM_SHARDS,
)


def audit_tables(store: Store, targets: Sequence[Target], now: datetime) -> DataFrame:
    """Upsert the metrics for each target and run, and return their measurements, score and verdict.

    A target without an audit day is evaluated as of the UTC date of ``now``.
    """
    if not targets:
        raise ValueError("An audit needs at least one target")
    measurements = run_concurrently(
        store.spark, *(partial(_measured, store, target, now) for target in targets)
    )
    target_thresholds = [target.applicable(target.thresholds) for target in targets]
    metrics = (
        quality.build_metric_rows(df, now, thresholds, carry="table_name")
        for df, thresholds in zip(measurements, target_thresholds)
    )
    store.upsert(TABLE_METRICS, union_all(metrics))
    return union_all(map(quality.with_score, measurements, target_thresholds)).select(
        "table_name",
        F.col("run_id").alias("source_run_id"),
        "row_count",
        "completeness",
        "freshness_days",
        *named(null_keys="null_ids", duplicate_keys="duplicate_ids"),
        "negative_rows",
        "score",
        "verdict",
    )


def _measured(store: Store, target: Target, now: datetime) -> DataFrame:
    audit_day = target.audit_day or now.astimezone(timezone.utc).date()
    audit_columns = {
        "table_name": F.lit(target.table),
        "freshness_days": F.coalesce(
            "age_days", F.lit(quality.UNDATED_AGE_DAYS if target.date else None)
        ),
        "succeeded": F.lit(True),
        "semantic_failed": F.lit(False),
    }
    return materialize(
        quality.measure_table(
            *load_target_tables(store, target), target, audit_day
        ).withColumns(audit_columns)
    )
