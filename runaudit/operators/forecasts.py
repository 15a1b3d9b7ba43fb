"""Predict failure probability and execution time from historical runs.

Sums use exact decimal arithmetic and training rows are sorted, so results are deterministic on any cluster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import timestamp_literal
from runaudit.functions.columns import is_true, named
from runaudit.functions.numbers import sigmoid
from runaudit.operators.ordered import as_of_join, last_non_null, total
from runaudit.operators.relational import lookup_join
from runaudit.session import materialize

FAILURE_FEATURES = ("last_failed", "failure_odds")

# Priors for a job with no history: one failure per ten successes, and one minute of execution time.
PRIOR_FAILURES, PRIOR_SUCCESSES = 1, 10
PRIOR_EXECUTION_MS = 60_000.0
# Shrinkage weight of the workload mean, as an equivalent number of the job's own runs.
WORKLOAD_WEIGHT = 0.1


def build_failure_features(runs: DataFrame) -> DataFrame:
    """Build point-in-time features as of each timed run's start: the job's last outcome and failure log-odds."""
    timed_runs = runs.filter((F.col("start_ms") > 0) & (F.col("end_ms") > 0)).select(
        "run_id",
        "job_id",
        *named(
            failed=~F.col("succeeded"),
            started_at=F.timestamp_millis("start_ms"),
            # Clock skew can put the end before the start, which would leak a run's label into its own features.
            known_at=F.timestamp_millis(F.greatest("start_ms", "end_ms")),
        ),
    )
    failed = F.col("failed")
    history = as_of_join(
        timed_runs,
        timed_runs,
        ["job_id"],
        ("started_at", "run_id"),
        ("known_at", "run_id"),
        inclusive=False,
        last_failed=last_non_null(failed),
        failures=total(failed.cast("int")),
        successes=total((~failed).cast("int")),
    )
    log_odds = F.log(
        (F.col("failures") + PRIOR_FAILURES) / (F.col("successes") + PRIOR_SUCCESSES)
    )
    return history.withColumns(
        {
            "last_failed": is_true("last_failed").cast("double"),
            "failure_odds": F.round(log_odds, 1),
        }
    )


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its failure log-odds, or the job's own if a class has no examples.

    The features have at most a few hundred distinct values. One pass aggregates the runs into counts, and
    the regression iterates over those weighted rows only.
    """
    counts = training_df.groupBy(*FAILURE_FEATURES, "failed").count()
    counts = materialize(counts.repartition(1).sortWithinPartitions(*counts.columns))
    if counts.select("failed").distinct().count() < 2:
        return F.col("failure_odds")
    training_columns = named(
        features=array_to_vector(F.array(*FAILURE_FEATURES)),
        label=F.col("failed").cast("double"),
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(
        counts.select(*training_columns, "count")
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FAILURE_FEATURES, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def predict_failure_probabilities(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict failure probability for runs started at or after ``cutoff``, training on runs finished before it."""
    features_df = materialize(build_failure_features(runs))
    log_odds = _fit_log_odds(
        features_df.filter(F.col("known_at") < timestamp_literal(cutoff))
    )
    scoring_df = features_df.filter(F.col("started_at") >= timestamp_literal(cutoff))
    return scoring_df.select(
        "run_id", "job_id", "failed", sigmoid(log_odds).alias("failure_probability")
    )


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(28,10)")).cast("double")


def _with_input_size(runs: DataFrame, events: DataFrame) -> DataFrame:
    input_sizes = events.groupBy(F.col("source_run_id").alias("run_id")).agg(
        F.count("*").alias("input_rows")
    )
    timed_runs = runs.filter((F.col("end_ms") > 0) & (F.col("execution_ms") > 0)).join(
        input_sizes, "run_id", "left"
    )
    return timed_runs.select(
        "run_id", "job_id", "end_time", "input_rows", "execution_ms"
    ).fillna({"input_rows": 0})


def _compute_job_moments(training_df: DataFrame) -> DataFrame:
    """Compute per-job means of log size and log time, and the centred sums of squares and cross-products."""
    log_size = F.log1p("input_rows")
    log_time = F.log("execution_ms")
    run_count = F.count("*")
    sum_log_size = _exact_sum(log_size)
    sum_log_time = _exact_sum(log_time)
    return training_df.groupBy("job_id").agg(
        *named(
            runs=run_count,
            mean_size=sum_log_size / run_count,
            mean_time=sum_log_time / run_count,
            squares=_exact_sum(log_size * log_size)
            - sum_log_size * sum_log_size / run_count,
            products=_exact_sum(log_size * log_time)
            - sum_log_size * sum_log_time / run_count,
        )
    )


def estimate_execution_time(
    runs: DataFrame, catalog: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Estimate the execution time of each run that ended at or after ``cutoff``.

    Time is modelled as a power law of input size, with a shared exponent and a per-job intercept in log space.
    The exponent is fitted within jobs, so slow jobs with large inputs do not inflate it. A job without
    history falls back to its workload's mean intercept, then to the global mean.
    """
    runs_with_size = materialize(_with_input_size(runs, events))
    is_training = F.col("end_time") < timestamp_literal(cutoff)
    moments = _compute_job_moments(runs_with_size.filter(is_training))
    jobs = materialize(
        moments.join(catalog.select("job_id", "workload"), "job_id", "full")
    )

    # The added 1 is a ridge penalty that shrinks the exponent towards 0 when input sizes barely vary.
    (exponent,) = jobs.agg(
        F.zeroifnull(_exact_sum(F.col("products")) / (_exact_sum(F.col("squares")) + 1))
    ).first()
    job_intercept = F.col("mean_time") - exponent * F.col("mean_size")
    mean_intercept = F.try_divide(_exact_sum(job_intercept), F.count(job_intercept))
    workloads = jobs.groupBy("workload").agg(mean_intercept.alias("workload_level"))

    prior_intercept = F.coalesce(
        "workload_level",
        jobs.agg(mean_intercept).scalar(),
        F.log(F.lit(PRIOR_EXECUTION_MS)),
    )
    job_weight = F.col("runs") / (F.col("runs") + WORKLOAD_WEIGHT)
    intercept = prior_intercept + F.zeroifnull(
        job_weight * (job_intercept - prior_intercept)
    )
    predicted = F.exp(intercept + exponent * F.log1p("input_rows")).alias(
        "predicted_ms"
    )
    scoring_df = lookup_join(
        lookup_join(runs_with_size.filter(~is_training), jobs, "job_id"),
        workloads,
        "workload",
    )
    return scoring_df.select(
        "run_id", "job_id", "input_rows", "execution_ms", predicted
    )
