"""Tests that results are unchanged after an interruption between writes or the loss of executor shuffle output."""

import json

import pytest

from runaudit.jobs.analyzer import Analyzer
from runaudit.jobs.cycle import run_cycle
from runaudit.operators.models import LiveModel
from runaudit.operators.policies import Policy
from runaudit.plans.catalog import queries
from runaudit.sources import tables
from tests import builders as b

INPUT_TABLES = {
    "job_runs": [b.run(1), b.run(2), b.run(2), b.run(3, result="FAILED"), b.run(4)],
    "job_catalog": [
        b.job(1, tasks=[b.task("/code/value.sql"), b.task("/code/absent.sql")])
    ],
    "workspace_files": [b.make_source_file("/code/value.sql", b.BAD_CODE)],
    "customer_events": [b.make_event(1, 7, 5.0)],
    "customer_ltv": [b.output(1, 7, 5.0)],
    "watched_jobs": [b.make_watched_job(1)],
    "analysis_requests": [b.make_request(4, "RUNNING")],
    "run_reports": [b.make_report(4, created_at=b.timestamp_at(hours=1))],
}


def make_recording_analyzer(path) -> Analyzer:
    reply = b.make_review_reply(
        "FAIL", "The sign is dropped.", b.make_fix_patch("/code/value.sql")
    )

    def complete(prompt: str, max_tokens: int) -> str:
        with open(path, "a") as log:
            log.write(f"{json.loads(prompt)['result_state']} {max_tokens}\n")
        return reply

    return Analyzer(Policy(), LiveModel(complete, "recording"))


def snapshot_service_tables(store) -> dict:
    return {
        table.name: b.rows(store.read(table).drop("latency_ms", "invoked_at"))
        for table in tables.SERVICE_TABLES
    }


def test_cycle_resumes_after_each_write_without_data_loss_or_duplicate_calls(
    store_of, tmp_path
):
    baseline_store = store_of(**INPUT_TABLES)
    written_tables = run_cycle(
        baseline_store, make_recording_analyzer(tmp_path / "unbroken"), b.NOW
    )

    interrupted_store = store_of(**INPUT_TABLES)
    analyzer = make_recording_analyzer(tmp_path / "interrupted")
    for table in dict.fromkeys(written_tables):
        assert (
            run_cycle(interrupted_store, analyzer, b.NOW, stop_after=table)[-1] == table
        )
        assert "COMPLETED" not in b.rows(
            interrupted_store.read(tables.ANALYSIS_REQUESTS), "status"
        )
    assert tables.RUN_REPORTS not in run_cycle(interrupted_store, analyzer, b.NOW)

    assert snapshot_service_tables(interrupted_store) == snapshot_service_tables(
        baseline_store
    )
    scores = b.rows(
        interrupted_store.read(tables.RUN_REPORTS), "source_run_id", "score"
    )
    assert scores == [(1, 50), (2, 80), (3, 55), (4, 80)]
    assert sorted((tmp_path / "interrupted").read_text().splitlines()) == [
        "FAILED 1600",
        *["SUCCESS 1600"] * 3,
    ]


@pytest.mark.parametrize(
    "name",
    ["duration_baselines", "filter_reports", "sample_outputs", "downstream_impact"],
)
def test_result_is_recomputed_identically_after_shuffle_output_loss(
    spark, sample_dir, name
):
    result = queries()[name](spark, sample_dir)
    expected = sorted(map(repr, result.collect()))
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and sorted(map(repr, result.collect())) == expected
