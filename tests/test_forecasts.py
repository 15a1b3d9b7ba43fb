"""Tests that forecasts beat naive baselines on held-out data, are deterministic and have no target leakage."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from runaudit.operators import forecasts as learning
from runaudit.operators.runs import finished_runs, successful_runs
from runaudit.plans import forecasts
from runaudit.plans.forecasts import TRAINING_CUTOFF
from runaudit.sources.lake import Lake
from tests import builders as b

CUTOFF_MS = b.epoch_ms(TRAINING_CUTOFF)


@pytest.fixture(scope="module")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def test_failed_runs_get_higher_probabilities(spark, large_dir):
    predictions = forecasts.predict_run_failure(spark, large_dir).toPandas()
    assert (
        len(predictions) >= 2_000
        and predictions.run_id.is_unique
        and predictions.failure_probability.between(0, 1).all()
    )
    assert compute_roc_auc(predictions.failure_probability, predictions.failed) > 0.7


def test_no_target_leakage_when_run_ends_before_it_starts(spark, lake_of):
    history = [
        b.run(
            n,
            n % 3,
            b.timestamp_at(hours=n),
            "FAILED" if n % 3 == 0 or n % 7 == 0 else "SUCCESS",
        )
        for n in range(60)
    ]

    def predict_probabilities(result: str) -> list:
        held_out_runs = [
            b.run(100, 0, b.timestamp_at(days=5), result, start_ms=CUTOFF_MS),
            b.run(101, 99, b.timestamp_at(days=20), result),
        ]
        predictions_df = forecasts.predict_run_failure(
            spark, lake_of(job_runs=history + held_out_runs).folder
        )
        return b.rows(predictions_df, "run_id", "failure_probability")

    (_, failing_job_prob), (_, unseen_job_prob) = predictions_if_failed = (
        predict_probabilities("FAILED")
    )
    assert (
        predictions_if_failed == predict_probabilities("SUCCESS")
        and 0 < unseen_job_prob < failing_job_prob < 1
    )


@pytest.mark.parametrize("history", [[], ["SUCCESS"] * 3, ["FAILED"] * 3])
def test_predicts_probability_with_empty_or_single_class_history(
    spark, lake_of, history
):
    runs = [
        b.run(n, end=b.timestamp_at(hours=n), result=result)
        for n, result in enumerate(history)
    ]
    lake = lake_of(job_runs=[*runs, b.run(9, end=b.timestamp_at(days=20))])
    (probability,) = b.rows(
        forecasts.predict_run_failure(spark, lake.folder), "failure_probability"
    )
    assert 0 <= probability <= 1


def test_failure_probabilities_do_not_depend_on_partitioning(spark, sample_dir):
    runs_df = finished_runs(Lake(spark, sample_dir).job_runs)
    expected_df, actual_df = (
        learning.predict_failure_probabilities(runs_df.repartition(n), TRAINING_CUTOFF)
        for n in (1, 7)
    )
    assert b.rows(expected_df) == b.rows(actual_df)


def test_execution_estimates_beat_global_median_baseline(spark, large_dir):
    predictions = forecasts.predict_execution_time(spark, large_dir).toPandas()
    training_df = successful_runs(Lake(spark, large_dir).job_runs).where(
        F.col("end_ms").between(1, CUTOFF_MS - 1)
    )
    median_ms = (
        training_df.where("execution_ms > 0").agg(F.median("execution_ms")).first()[0]
    )
    model_error = np.abs(
        np.log(predictions.predicted_ms / predictions.execution_ms)
    ).median()
    baseline_error = np.abs(np.log(median_ms / predictions.execution_ms)).median()
    assert (
        len(predictions) >= 300 and np.isfinite(np.log(predictions.predicted_ms)).all()
    )
    assert model_error < baseline_error / 4


def test_execution_estimates_have_no_target_leakage(spark, sample_dir):
    lake = Lake(spark, sample_dir)
    runs_df = successful_runs(lake.job_runs)
    slowed_runs_df = runs_df.repartition(7).withColumn(
        "execution_ms", F.expr(f"execution_ms * if(end_ms < {CUTOFF_MS}, 1, 9)")
    )
    shared_args = (lake.job_catalog, lake.customer_events, TRAINING_CUTOFF)
    expected_df, actual_df = (
        learning.estimate_execution_time(df, *shared_args)
        for df in (runs_df, slowed_runs_df)
    )
    assert b.rows(expected_df, "run_id", "predicted_ms") == b.rows(
        actual_df, "run_id", "predicted_ms"
    )


def test_unseen_jobs_fall_back_to_workload_or_global_estimate(spark, lake_of):
    training_runs = [b.run(1, 1, execution_ms=100), b.run(2, 2, execution_ms=10_000)]
    held_out_runs = [
        b.run(job_id, job_id, b.timestamp_at(days=20), execution_ms=5)
        for job_id in (3, 4)
    ]
    catalog = [
        b.job(1, workload="light"),
        b.job(2, workload="heavy"),
        b.job(3, workload="heavy"),
    ]
    predictions_df = forecasts.predict_execution_time(
        spark,
        lake_of(job_runs=training_runs + held_out_runs, job_catalog=catalog).folder,
    )
    assert dict(b.rows(predictions_df, "job_id", "predicted_ms")) == pytest.approx(
        {3: 10_000, 4: 1_000}
    )
    cold_start_df = forecasts.predict_execution_time(
        spark, lake_of(job_runs=held_out_runs).folder
    )
    assert b.rows(cold_start_df, "predicted_ms") == pytest.approx(
        [learning.PRIOR_EXECUTION_MS] * 2
    )


def test_flagged_jobs_get_higher_risk_scores(spark, large_dir):
    predictions = forecasts.learn_source_triage(spark, large_dir).toPandas()
    assert (
        len(predictions) >= 150
        and (predictions.job_id % 5 == 0).all()
        and predictions.risk.between(0, 1).all()
    )
    assert compute_roc_auc(predictions.risk, predictions.flagged) > 0.9


def test_risk_score_depends_on_source_code_without_target_leakage(spark, lake_of):
    jobs = {
        n: ("/bad.sql", "FAIL") if n % 2 else ("/good.sql", "PASS")
        for n in (1, 2, 3, 4, 6, 7)
    }
    jobs |= {
        5: ("/bad.sql", "FAIL"),
        10: ("/copy.sql", "PASS"),
        15: ("/warned.sql", "FAIL"),
        20: ("/gone.sql", "FAIL"),
    }
    source_by_path = {
        "/bad.sql": b.BAD_CODE,
        "/copy.sql": b.BAD_CODE,
        "/good.sql": b.GOOD_CODE,
    }
    source_by_path["/warned.sql"] = f"-- never sum(abs(amount))\n{b.GOOD_CODE}"
    lake = lake_of(
        job_catalog=[b.job(n, tasks=[b.task(path)]) for n, (path, _) in jobs.items()],
        job_runs=[b.run(n, n) for n in jobs],
        model_calls=[
            b.make_model_call(n, n, b.make_review_reply(verdict))
            for n, (_, verdict) in jobs.items()
        ],
        workspace_files=[
            b.make_source_file(path, source) for path, source in source_by_path.items()
        ],
    )
    risk_by_job = dict(
        b.rows(forecasts.learn_source_triage(spark, lake.folder), "job_id", "risk")
    )
    assert (
        set(risk_by_job) == {5, 10, 15}
        and risk_by_job[5] == risk_by_job[10] > 0.5 > risk_by_job[15]
    )
