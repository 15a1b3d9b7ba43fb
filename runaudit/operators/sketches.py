"""Approximate aggregations based on mergeable, bounded-size sketches, for when exact results are not required."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import named
from runaudit.functions.numbers import is_finite
from runaudit.operators.durations import phase_durations
from runaudit.operators.relational import lookup_join

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches still stay small.
HLL_PRECISION = 14
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000


def _approx_quantiles(column: str, **quantiles: float) -> list[Column]:
    estimates = F.percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_customer_coverage(
    runs: DataFrame, events: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Estimate the number of distinct input and output customers per job, across all its runs."""
    run_jobs = runs.select(F.col("run_id").alias("source_run_id"), "job_id")

    def estimate_distinct_customers(df: DataFrame, output_column: str) -> DataFrame:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_PRECISION))
        return (
            lookup_join(df, run_jobs, "source_run_id", "inner")
            .groupBy("job_id")
            .agg(estimate.alias(output_column))
        )

    return (
        run_jobs.groupBy("job_id")
        .agg(F.count("*").alias("runs"))
        .join(estimate_distinct_customers(events, "input_customers"), "job_id", "left")
        .join(
            estimate_distinct_customers(outputs, "output_customers"), "job_id", "left"
        )
        .fillna(0, ["input_customers", "output_customers"])
    )


def estimate_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 durations per job and phase."""
    exact_aggs = named(value_count=F.count("*"), max_ms=F.max("value_ms"))
    approx_aggs = _approx_quantiles("value_ms", p50_ms=0.5, p90_ms=0.9, p99_ms=0.99)
    return (
        phase_durations(runs)
        .groupBy("job_id", "dimension")
        .agg(*exact_aggs, *approx_aggs)
    )


def estimate_value_distribution(outputs: DataFrame) -> DataFrame:
    """Estimate the distribution of finite LTVs per run. The summary can be shown where row-level data cannot."""
    exact_aggs = named(
        value_count=F.count("*"), min_ltv=F.min("ltv"), max_ltv=F.max("ltv")
    )
    approx_aggs = _approx_quantiles("ltv", p05_ltv=0.05, p50_ltv=0.5, p95_ltv=0.95)
    return (
        outputs.filter(is_finite("ltv"))
        .groupBy("source_run_id")
        .agg(*exact_aggs, *approx_aggs)
    )
