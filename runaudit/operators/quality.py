"""Compute data quality metrics for run outputs, check them against thresholds, and score the runs."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from runaudit.functions import evidence
from runaudit.functions.clock import timestamp_literal
from runaudit.functions.columns import is_true, named, named_struct
from runaudit.functions.scoring import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    risk_score,
    severity_from_score,
    verdict_from_score,
)
from runaudit.operators.relational import lookup_join, split_hot_keys
from runaudit.operators.runs import SUCCESS
from runaudit.operators.targets import LIFETIME_VALUES, Target, has_null

# Sentinel age for output with no dates, and the metric name for a business rule breach.
UNDATED_AGE_DAYS = 999
BREACH_METRIC = "semantic_policy_violations"

MEASUREMENTS = (
    "completeness",
    "age_days",
    "null_ids",
    "duplicate_ids",
    "negative_rows",
)


class Check(NamedTuple):
    """A data quality check on a run: the metric, its value, its threshold and whether it passed."""

    metric: str
    value: Column
    threshold: Column
    passed: Column


def profile(
    outputs: DataFrame,
    *extra_aggs: Column,
    target: Target = LIFETIME_VALUES,
    rescan: bool = False,
) -> DataFrame:
    """Compute summary counts for each run's output. Spark aggregates by key first, spreading large runs across tasks.

    Small runs get spread too, so a second shuffle has to merge their counts. Set ``rescan`` if ``outputs`` is cheap
    to scan three times: all but the largest runs are then partitioned by run and counted in key order.
    """
    rows = outputs.withColumns(
        {"_negative": F.col(target.measure) < 0, "_day": target.day_in(outputs)}
    )
    base_aggs = named(
        row_count=F.count("*"),
        null_ids=F.count_if(has_null(target.key)),
        negative_rows=F.count_if("_negative"),
        newest_date=F.max("_day"),
    )

    def aggregate_runs(grouped: GroupedData, distinct_keys: Column) -> DataFrame:
        return grouped.agg(
            distinct_keys.alias("distinct_keys"), *base_aggs, *extra_aggs
        )

    if not (rescan and target.run):
        return aggregate_runs(
            rows.groupBy(*target.by_run()), F.count_distinct(*target.key)
        )

    large_run_rows, small_run_rows = split_hot_keys(
        rows.withColumn("_run", *target.by_run()), "_run"
    )
    run_window = Window.partitionBy("_run").orderBy(*target.key)
    previous_key = F.struct(*(F.lag(name).over(run_window) for name in target.key))
    small_run_rows = small_run_rows.withColumn(
        "_new_key", ~has_null(target.key) & (F.struct(*target.key) != previous_key)
    )
    large_run_counts = aggregate_runs(
        large_run_rows.groupBy("_run"), F.count_distinct(*target.key)
    )
    small_run_counts = aggregate_runs(
        small_run_rows.groupBy("_run"), F.count_if("_new_key")
    )
    # Rebalancing shuffles only one row per run, and keeps downstream join tasks from holding the sort's memory.
    return (
        large_run_counts.unionByName(small_run_counts)
        .hint("rebalance", "_run")
        .withColumnRenamed("_run", "source_run_id")
    )


def _count_input_keys(inputs: DataFrame, target: Target) -> DataFrame:
    return inputs.groupBy(*target.by_run()).agg(
        F.count_distinct(*target.input_key).alias("input_keys")
    )


def _with_counts(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Join counts to runs by run ID. If ``counts`` has no run ID column, add its single row to every run."""
    if "source_run_id" in counts.columns:
        return runs.join(
            counts.withColumnRenamed("source_run_id", "run_id"), "run_id", "left"
        )
    return runs.withColumn("counts", counts.select(F.struct("*")).scalar()).select(
        *runs.columns, "counts.*"
    )


def profile_with_age(
    outputs: DataFrame, runs: DataFrame, max_age_days: int = 1
) -> DataFrame:
    """Profile each run's output, adding the newest row's age and the stale row count as of the run's end date."""
    end_dates = runs.select(F.col("run_id").alias("source_run_id"), "end_date")
    age = F.datediff("end_date", "as_of_date")
    stale_rows = F.when(F.count("end_date") > 0, F.count_if(age > max_age_days))
    return profile(
        lookup_join(outputs, end_dates, "source_run_id"),
        *named(freshness_days=F.min(age), stale_rows=stale_rows),
    )


def filter_to_successful_runs(
    rows: DataFrame, runs: DataFrame, run_column: str | None = "source_run_id"
) -> DataFrame:
    """Keep the rows of successful ``runs``. If the table is partitioned by run, other partitions are pruned."""
    if run_column is None:
        return rows
    # Dynamic partition pruning requires a plain equality join against a side filtered by a comparison.
    run_ids = runs.filter(F.col("result_state") == SUCCESS).select(
        *named(_run="run_id"), F.col("run_id").alias(run_column)
    )
    return lookup_join(
        rows, run_ids, run_column, "left_semi", F.col(run_column) == F.col("_run")
    )


def with_measurements(
    runs: DataFrame,
    inputs: DataFrame | None,
    outputs: DataFrame,
    target: Target = LIFETIME_VALUES,
    rescan: bool = False,
) -> DataFrame:
    """Add the ``MEASUREMENTS`` columns to each run. An unsuccessful run is treated as having no output.

    ``rescan`` reduces shuffle volume when ``outputs`` is read directly from a table; see ``profile``.
    """
    profiled = _with_counts(runs, profile(outputs, target=target, rescan=rescan))
    if inputs is not None:
        profiled = _with_counts(profiled, _count_input_keys(inputs, target))

    def get_count_or_zero(name: str) -> Column:
        return F.zeroifnull(F.when(F.col("succeeded"), F.col(name)))

    expected_keys = (
        F.lit(None) if inputs is None else F.greatest("input_keys", F.lit(1))
    )
    audit_date = F.lit(target.audit_day) if target.audit_day else F.col("end_date")
    measurements = named(
        completeness=get_count_or_zero("distinct_keys") / expected_keys,
        age_days=F.when(F.col("succeeded"), F.datediff(audit_date, "newest_date")),
        null_ids=get_count_or_zero("null_ids"),
        duplicate_ids=get_count_or_zero("row_count")
        - get_count_or_zero("distinct_keys"),
        negative_rows=get_count_or_zero("negative_rows"),
    )
    return profiled.select(*runs.columns, *measurements)


def measure_table(
    inputs: DataFrame | None, outputs: DataFrame, target: Target, audit_date: date
) -> DataFrame:
    """Compute ``row_count`` and ``MEASUREMENTS`` per ``run_id`` as of ``audit_date``. A table with no run column is run 0."""
    counts = profile(outputs, target=target)
    counts = counts.withColumn(
        "run_id", F.col("source_run_id") if target.run else F.lit(0).cast("bigint")
    )
    if inputs is not None:
        counts = _with_counts(counts, _count_input_keys(inputs, target))
    measurements = named(
        completeness=F.col("distinct_keys")
        / (F.lit(None) if inputs is None else F.greatest("input_keys", F.lit(1))),
        age_days=F.datediff(F.lit(audit_date), "newest_date"),
        duplicate_ids=F.col("row_count") - F.col("distinct_keys"),
    )
    return counts.select(
        "run_id", "row_count", "null_ids", "negative_rows", *measurements
    )


def build_checks(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> list[Check]:
    """Build up to five checks for a measured run. Unsuccessful runs fail completeness and freshness at any threshold."""
    completeness = F.col("completeness")
    age = F.col("age_days")

    def make_check(
        metric: str, value: Column, threshold: float | Column, passed: Column
    ) -> Check:
        return Check(
            metric,
            value.cast("double"),
            F.lit(threshold).cast("double"),
            is_true(passed),
        )

    def expect_zero(metric: str, count_column: str) -> Check:
        return make_check(metric, F.col(count_column), 0, F.col(count_column) == 0)

    min_completeness = thresholds.min_completeness
    max_age = thresholds.max_freshness_days
    optional_checks = []
    if min_completeness is not None:
        optional_checks.append(
            make_check(
                "completeness",
                completeness,
                min_completeness,
                F.col("succeeded") & (completeness >= min_completeness),
            )
        )
    if max_age is not None:
        optional_checks.append(
            make_check(
                "freshness_days",
                F.coalesce(age, F.lit(UNDATED_AGE_DAYS)),
                max_age,
                age <= max_age,
            )
        )
    return [
        *optional_checks,
        expect_zero("customer_id_nulls", "null_ids"),
        expect_zero("customer_id_duplicates", "duplicate_ids"),
        expect_zero("negative_ltv", "negative_rows"),
    ]


def _breach_check() -> Check:
    return Check(BREACH_METRIC, F.lit(1.0), F.lit(0.0), F.lit(False))


def count_failed_checks(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Count the data quality checks that a measured run fails."""
    return sum((~check.passed).cast("int") for check in build_checks(thresholds))


def with_score(
    assessed: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``failed_checks``, ``score``, ``verdict`` and ``severity`` to measured and reviewed runs."""
    has_breach = F.col("semantic_failed")
    score = F.col("score")
    return (
        assessed.withColumn("failed_checks", count_failed_checks(thresholds))
        .withColumn(
            "score",
            risk_score(
                F.col("failed_checks") + has_breach.cast("int"),
                has_breach,
                F.col("succeeded"),
            ),
        )
        .withColumns(
            {
                "verdict": verdict_from_score(score, thresholds),
                "severity": severity_from_score(score, thresholds),
            }
        )
    )


def build_metric_rows(
    assessed: DataFrame,
    now: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    carry: str = "end_date",
) -> DataFrame:
    """Build one metric row per run and check, plus one for each run whose code breaches the business rules."""

    def to_metric_struct(check: Check) -> Column:
        return named_struct(
            metric_key=F.lit(check.metric),
            metric_value=check.value,
            threshold_value=check.threshold,
            passed=check.passed,
        )

    metric_structs = F.array(
        *map(to_metric_struct, build_checks(thresholds)),
        F.when(F.col("semantic_failed"), to_metric_struct(_breach_check())),
    )
    metrics = assessed.select(
        *named(source_run_id="run_id", measured_at=timestamp_literal(now)),
        carry,
        F.inline(metric_structs),
    )
    return metrics.filter(F.isnotnull("metric_key"))


def _check_to_evidence_item(
    source: str, check: Check, **extra_fields: Column
) -> Column:
    return evidence.build_item(source=source, **check._asdict(), **extra_fields)


def build_measured_evidence(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Build the evidence available before the review: the run's result state, duration and data quality checks."""
    run_items = [
        evidence.build_item(source=evidence.SOURCE_RUN, metric=name, value=F.col(name))
        for name in ("result_state", "duration_ms")
    ]
    return F.array(
        *run_items,
        *(
            _check_to_evidence_item(evidence.SOURCE_CHECK, check)
            for check in build_checks(thresholds)
        ),
    )


def evidence_json(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Serialize a run's evidence to JSON for storage: the measurements, then any model call error, then any breach."""
    model_error = evidence.build_item(
        source=evidence.SOURCE_MODEL_ERROR, metric="fallback", value=F.col("call_error")
    )
    breach = _check_to_evidence_item(
        evidence.SOURCE_REVIEW, _breach_check(), finding=F.col("finding")
    )
    review_items = F.array(
        F.when(F.isnotnull("call_error"), model_error),
        F.when(F.col("semantic_failed"), breach),
    )
    return F.to_json(
        F.concat(build_measured_evidence(thresholds), F.array_compact(review_items))
    )
