"""Queries on the audited business data: transactions and the customer lifetime values (LTV) derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.jobs import lifetime_value, publishing
from runaudit.operators import outputs, revenue, sketches
from runaudit.operators.relational import with_membership_flag
from runaudit.operators.runs import finished_runs, successful_runs, unsuccessful_runs
from runaudit.plans.common import scratch_store
from runaudit.sources.lake import LakeSource, open_lake
from runaudit.sources.tables import CUSTOMER_LTV


def build_customer_ltv(
    spark: SparkSession, data: LakeSource, run_id: int = 1, scenario: str = "normal"
) -> DataFrame:
    """Compute each customer's LTV over all transactions, store it under ``run_id`` and return the stored rows."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    lifetime_value.build(store, lake.customer_events, run_id, scenario)
    return store.read(CUSTOMER_LTV).filter(F.col("source_run_id") == run_id)


def customer_gross_volume(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compare gross volume with net value per customer, showing the overstatement from using absolute amounts."""
    return revenue.compute_gross_volume(open_lake(spark, data).customer_events)


def check_transactions(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Check each finished run's input for future-dated transactions and refunds with the wrong sign."""
    lake = open_lake(spark, data)
    return revenue.check_transactions(
        lake.customer_events, finished_runs(lake.job_runs)
    )


def input_output_consistency(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Check whether each run's input and output contain the same customers."""
    lake = open_lake(spark, data)
    return revenue.check_customer_consistency(lake.customer_events, lake.customer_ltv)


def reconcile_ltv(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find customers in successful runs whose stored LTV is missing, unexpected, duplicated or incorrect."""
    lake = open_lake(spark, data)
    return revenue.reconcile(
        lake.customer_events, lake.customer_ltv, successful_runs(lake.job_runs)
    )


def detect_sign_loss(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Detect runs that summed absolute amounts instead of net revenue, using only the data and no model."""
    lake = open_lake(spark, data)
    return revenue.detect_sign_loss(lake.customer_events, lake.customer_ltv)


def sample_outputs(
    spark: SparkSession, data: LakeSource, rows_per_run: int = 20
) -> DataFrame:
    """Return a small, deterministic sample per run that can be sent to a model instead of the full output."""
    return outputs.sample(open_lake(spark, data).customer_ltv, rows_per_run)


def output_drift(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Report the customers added and removed in each successful run since the job's previous successful run."""
    lake = open_lake(spark, data)
    return outputs.compute_customer_drift(
        successful_runs(lake.job_runs), lake.customer_ltv
    )


def quarantine_output_rows(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Quarantine and return output rows with a null or duplicate customer ID or a negative LTV."""
    quarantined = publishing.quarantine(scratch_store(open_lake(spark, data)))
    return quarantined.select(*outputs.ROW_COLUMNS, *outputs.RULE_FLAGS)


def publish_trusted_ltv(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Publish each job's latest customer LTVs, using only runs that passed every check."""
    return publishing.publish_trusted(scratch_store(open_lake(spark, data)))


def rewrite_run_outputs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Recompute and overwrite the output of unsuccessful runs, then summarize each run's stored output."""
    lake = open_lake(spark, data)
    store = scratch_store(lake)
    lifetime_value.rerun_unsuccessful(store)
    rerun_ids = unsuccessful_runs(lake.job_runs).select(
        F.col("run_id").alias("source_run_id")
    )
    totals = with_membership_flag(
        outputs.compute_run_totals(store.read(CUSTOMER_LTV)),
        rerun_ids,
        "source_run_id",
        "rewritten",
    )
    return totals.select(
        "source_run_id", "rewritten", "row_count", "total_ltv", "newest_date"
    )


def approx_customer_coverage(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Estimate the number of distinct input and output customers per job, across all its runs."""
    lake = open_lake(spark, data)
    return sketches.estimate_customer_coverage(
        finished_runs(lake.job_runs), lake.customer_events, lake.customer_ltv
    )


def approx_ltv_distribution(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Estimate the LTV distribution of each run's output."""
    return sketches.estimate_value_distribution(open_lake(spark, data).customer_ltv)
