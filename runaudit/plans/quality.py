"""Queries that measure and score the data quality of run outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.functions.columns import named
from runaudit.jobs.analyzer import store_metrics
from runaudit.jobs.table_audit import audit_tables
from runaudit.operators import policies, quality, reports, reviews
from runaudit.operators.runs import finished_runs
from runaudit.operators.targets import LIFETIME_VALUES, Target
from runaudit.plans.common import AS_OF, load_assessed_runs, scratch_store
from runaudit.session import materialize
from runaudit.sources.lake import LakeSource, open_lake
from runaudit.sources.tables import BY_RUN, Table

RUN_EVIDENCE = Table(
    "run_evidence", "source_run_id bigint, evidence_json string", BY_RUN
)
# Default audit targets: the sales tables, each as of the day after its last load, and the LTV table.
SALES_TARGETS = (
    Target(
        "orders",
        ("o_orderkey",),
        "o_totalprice",
        "o_orderdate",
        input_table="lineitem",
        input_key=("l_orderkey",),
        audit_day=date(2001, 8, 2),
    ),
    Target(
        "lineitem",
        ("l_orderkey", "l_linenumber"),
        "l_extendedprice",
        "l_shipdate",
        audit_day=date(2001, 11, 7),
    ),
    Target(
        "customer",
        ("c_custkey",),
        "c_acctbal",
        input_table="orders",
        input_key=("o_custkey",),
    ),
    replace(LIFETIME_VALUES, audit_day=AS_OF.date()),
)


def score_runs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return the failed checks, score, verdict and severity of each finished run."""
    scored = quality.with_score(load_assessed_runs(open_lake(spark, data)))
    return scored.select(
        "run_id",
        "job_id",
        "failed_checks",
        "semantic_failed",
        "score",
        "verdict",
        "severity",
    )


def score_by_job_policy(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Score the runs of watched jobs using the thresholds of each job's registered policy."""
    lake = open_lake(spark, data)
    known_policies = policies.parse(lake.workspace_files)
    runs, thresholds = policies.with_job_thresholds(
        load_assessed_runs(lake), lake.watched_jobs, known_policies
    )
    scored = quality.with_score(runs, thresholds)
    return scored.select(
        "run_id", "job_id", "policy_version", "failed_checks", "score", "verdict"
    )


def unreviewed_passes(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find runs that passed without a code review. A missing review does not increase the risk score."""
    lake = open_lake(spark, data)
    passed_runs = quality.with_score(load_assessed_runs(lake)).filter(
        F.col("verdict") == "PASS"
    )
    passed_runs = materialize(
        passed_runs.select(
            "run_id", "job_id", "sources", "has_sources", "model_verdict", "call_error"
        )
    )
    return (
        reviews.with_unreviewed_reason(passed_runs, lake.workspace_files)
        .select("run_id", "job_id", "reason")
        .dropna()
    )


def audit_named_tables(
    spark: SparkSession,
    data: LakeSource,
    targets: Sequence[Target] = SALES_TARGETS,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return the quality checks, score and verdict of each target table, per run if it has a run column."""
    return audit_tables(scratch_store(open_lake(spark, data)), targets, now)


def profile_outputs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Profile each run's output: row count, distinct customers, null keys, negative values and freshness."""
    lake = open_lake(spark, data)
    return quality.profile_with_age(
        lake.customer_ltv, finished_runs(lake.job_runs)
    ).select(
        "source_run_id",
        "row_count",
        F.col("distinct_keys").alias("distinct_customers"),
        "null_ids",
        "negative_rows",
        "newest_date",
        "freshness_days",
        "stale_rows",
    )


def measure_quality(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Store and return the quality metrics of every finished run: each check's value, threshold and result."""
    lake = open_lake(spark, data)
    columns = [
        "run_id",
        "end_date",
        "succeeded",
        "semantic_failed",
        *quality.MEASUREMENTS,
    ]
    assessed_runs = materialize(load_assessed_runs(lake).select(columns))
    return store_metrics(scratch_store(lake), assessed_runs, now).drop("measured_at")


def run_evidence(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Upsert the ordered evidence for each run's verdict as JSON, then return one row per evidence item."""
    lake = open_lake(spark, data)
    documents = load_assessed_runs(lake).select(
        *named(source_run_id="run_id", evidence_json=quality.evidence_json())
    )
    items = reports.explode_evidence(
        scratch_store(lake).upsert(RUN_EVIDENCE, documents), hide_model_errors=False
    )
    text = F.coalesce("text_value", "finding").alias("text_value")
    return items.select(
        F.col("source_run_id").alias("run_id"),
        "position",
        "source",
        "metric",
        "number_value",
        text,
    )
