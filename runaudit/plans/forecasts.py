"""Queries that train on part of the history and return predictions alongside actuals for the holdout set."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.operators import forecasts, snapshots, triage
from runaudit.operators.runs import finished_runs, successful_runs
from runaudit.plans.common import AS_OF
from runaudit.sources.lake import LakeSource, open_lake

TRAINING_CUTOFF = AS_OF - timedelta(days=10)
NUM_FOLDS = 5


def predict_run_failure(
    spark: SparkSession, data: LakeSource, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each run after the cutoff, using only data available when it started."""
    return forecasts.predict_failure_probabilities(
        finished_runs(open_lake(spark, data).job_runs), cutoff
    )


def predict_execution_time(
    spark: SparkSession, data: LakeSource, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the execution time of each successful run after the cutoff from its job and input size."""
    lake = open_lake(spark, data)
    return forecasts.estimate_execution_time(
        successful_runs(lake.job_runs), lake.job_catalog, lake.customer_events, cutoff
    )


def learn_source_triage(
    spark: SparkSession, data: LakeSource, fold: int = 0
) -> DataFrame:
    """Predict the policy violation risk of each job's code in the given fold, training on the other four folds."""
    lake = open_lake(spark, data)
    labels = triage.compute_majority_verdicts(
        finished_runs(lake.job_runs), lake.model_calls
    )
    is_held_out = F.pmod("job_id", F.lit(NUM_FOLDS)) == fold
    return triage.predict_source_risk(
        labels,
        lake.job_catalog,
        snapshots.decode_files(lake.workspace_files),
        is_held_out,
    )
