"""End-to-end tests on runs with known outcomes: five scenarios plus boundary cases for every threshold."""

import json

import pytest

from runaudit.jobs.analyzer import Analyzer
from runaudit.jobs.cycle import run_cycle
from runaudit.operators import policies
from runaudit.operators.models import RecordedModel
from runaudit.plans.common import scratch_store
from runaudit.sources import tables
from runaudit.sources.lake import Lake
from tests import builders as b

CUSTOMER_IDS = range(1, 101)
SOURCE_PATH = "/code/value.sql"
STALE_DATE = b.timestamp_at(days=-2).date()
FAILING_REVIEW = b.make_review_reply(
    "FAIL", "The sign is dropped.", b.make_fix_patch(SOURCE_PATH)
)


def make_output_rows(
    num_customers: int = 100, day=b.START.date(), extra: tuple = ()
) -> list[tuple]:
    return [
        *(
            (customer_id, 100.0 + customer_id, day)
            for customer_id in CUSTOMER_IDS[:num_customers]
        ),
        *extra,
    ]


# Each case is (result state, output rows, model reply, expected (verdict, severity, score)).
CASES = {
    "normal": (
        "SUCCESS",
        make_output_rows(),
        b.make_review_reply("PASS"),
        ("PASS", "NONE", 0),
    ),
    "stale": (
        "SUCCESS",
        make_output_rows(day=STALE_DATE),
        b.make_review_reply("PASS"),
        ("WARN", "LOW", 15),
    ),
    "incomplete": (
        "SUCCESS",
        make_output_rows(90),
        b.make_review_reply("PASS"),
        ("WARN", "LOW", 15),
    ),
    "semantic_bug": (
        "SUCCESS",
        make_output_rows(),
        FAILING_REVIEW,
        ("FAIL", "MEDIUM", 50),
    ),
    "runtime_failure": (
        "FAILED",
        [],
        b.make_review_reply("UNKNOWN"),
        ("FAIL", "MEDIUM", 55),
    ),
    "just complete enough": ("SUCCESS", make_output_rows(99), "", ("PASS", "NONE", 0)),
    "just incomplete": ("SUCCESS", make_output_rows(98), "", ("WARN", "LOW", 15)),
    "one day old": (
        "SUCCESS",
        make_output_rows(day=b.timestamp_at(days=-1).date()),
        "",
        ("PASS", "NONE", 0),
    ),
    "dated tomorrow": (
        "SUCCESS",
        make_output_rows(day=b.timestamp_at(days=1).date()),
        "",
        ("PASS", "NONE", 0),
    ),
    "a null id fails two checks": (
        "SUCCESS",
        make_output_rows(extra=[(None, 1.0, STALE_DATE)]),
        "",
        ("FAIL", "MEDIUM", 30),
    ),
    "no output": ("SUCCESS", [], "", ("FAIL", "MEDIUM", 30)),
    "no result, whatever it wrote": (
        None,
        make_output_rows(extra=[(None, -1.0, STALE_DATE)]),
        FAILING_REVIEW,
        ("FAIL", "MEDIUM", 55),
    ),
    "four checks": (
        "SUCCESS",
        make_output_rows(90, extra=[(None, -1.0, STALE_DATE)]),
        "",
        ("FAIL", "HIGH", 60),
    ),
    "two checks and a breach": (
        "SUCCESS",
        make_output_rows(90, STALE_DATE),
        FAILING_REVIEW,
        ("FAIL", "CRITICAL", 80),
    ),
    "everything": (
        "SUCCESS",
        make_output_rows(90, STALE_DATE, [(None, -1.0, STALE_DATE)]),
        FAILING_REVIEW,
        ("FAIL", "CRITICAL", 100),
    ),
    "invented fix": (
        "SUCCESS",
        make_output_rows(),
        b.make_review_reply("FAIL", "", b.make_fix_patch(SOURCE_PATH, "nope")),
        ("FAIL", "MEDIUM", 50),
    ),
    "model down": ("SUCCESS", make_output_rows(), None, ("PASS", "NONE", 0)),
}
RUN_IDS = {case: run_id for run_id, case in enumerate(CASES, start=1)}


@pytest.fixture(scope="module")
def audited(spark, tmp_path_factory):
    runs = []
    events = []
    outputs = []
    model_calls = []
    for case, (result_state, output_rows, reply, _) in CASES.items():
        run_id = RUN_IDS[case]
        runs.append(b.run(run_id, result=result_state, scenario=case))
        events += [
            b.make_event(run_id, customer_id, 100.0 + customer_id)
            for customer_id in CUSTOMER_IDS
        ]
        outputs += [b.output(run_id, *row) for row in output_rows]
        model_calls.append(
            b.make_model_call(
                run_id,
                run_id,
                reply,
                error="503 unavailable" if reply is None else None,
            )
        )
    lake_dir = b.write_tables(
        tmp_path_factory.mktemp("scenarios"),
        job_runs=runs,
        customer_events=events,
        customer_ltv=outputs,
        model_calls=model_calls,
        job_catalog=[b.job(1, tasks=[b.task(SOURCE_PATH)])],
        watched_jobs=[b.make_watched_job(1)],
        console_requests=[b.make_console_request(1, "locale", locale="en")],
        workspace_files=[
            b.make_source_file(SOURCE_PATH, b.BAD_CODE),
            b.make_source_file("/policies/current.yml", b.POLICY),
        ],
    )
    lake = Lake(spark, lake_dir)
    store = scratch_store(lake)
    run_cycle(
        store,
        Analyzer(policies.load(lake.workspace_files), RecordedModel(lake.model_calls)),
        b.NOW,
    )
    return store


@pytest.fixture(scope="module")
def reports(audited):
    return {row.scenario: row for row in audited.read(tables.RUN_REPORTS).collect()}


@pytest.mark.parametrize("case", CASES)
def test_report_has_expected_verdict_severity_and_score(reports, case):
    assert (
        reports[case].verdict,
        reports[case].severity,
        reports[case].score,
    ) == CASES[case][-1]


def test_report_includes_policy_model_and_locale(reports):
    report = reports["stale"]
    assert (report.policy_version, report.policy_snapshot, report.model_endpoint) == (
        "1.1.0",
        b.POLICY,
        "large",
    )
    assert (report.report_locale, report.summary) == (
        "en",
        "The output is older than the policy allows.",
    )
    assert len({row.report_id for row in reports.values()}) == len(CASES)


def test_suggested_diff_is_kept_only_if_it_matches_source(reports):
    assert reports["semantic_bug"].suggested_diff == b.make_fix_patch(SOURCE_PATH)
    assert (
        reports["invented fix"].suggested_diff == reports["normal"].suggested_diff == ""
    )


def test_evidence_is_ordered_and_preserves_value_types(reports):
    evidence = json.loads(reports["semantic_bug"].evidence_json)
    assert evidence[:3] == [
        {"source": "jobs_api", "metric": "result_state", "value": "SUCCESS"},
        {"source": "jobs_api", "metric": "duration_ms", "value": 60_000},
        {
            "source": "quality_metrics",
            "metric": "completeness",
            "value": 1,
            "threshold": 0.99,
            "passed": True,
        },
    ]
    assert (len(evidence), evidence[-1]["finding"]) == (8, "The sign is dropped.")
    fallback = json.loads(reports["model down"].evidence_json)[-1]
    assert fallback == {
        "source": "llm",
        "metric": "fallback",
        "value": "503 unavailable",
    }


def test_every_model_call_is_logged_with_its_status(audited):
    log_by_run_id = {
        row.source_run_id: row for row in audited.read(tables.INVOCATION_LOG).collect()
    }
    error_statuses = {
        case: log_by_run_id[run_id].status
        for case, run_id in RUN_IDS.items()
        if log_by_run_id[run_id].status != "SUCCESS"
    }
    assert error_statuses == {"invented fix": "REJECTED", "model down": "FAILED"}
    rejection = json.loads(log_by_run_id[RUN_IDS["invented fix"]].error)
    assert rejection.pop("reason")
    assert rejection == {
        "header": f"--- {SOURCE_PATH}\n+++ {SOURCE_PATH}",
        "removed_lines": ["nope"],
        "context_line_count": 3,
        "matching_source_count": 1,
        "has_hunk": True,
    }


def test_metrics_snapshots_requests_and_cursor_are_stored(audited):
    metric_counts = dict(
        b.rows(audited.read(tables.QUALITY_METRICS).groupBy("source_run_id").count())
    )
    assert (
        metric_counts[RUN_IDS["normal"]],
        metric_counts[RUN_IDS["semantic_bug"]],
    ) == (5, 6)
    assert b.rows(audited.read(tables.SOURCE_SNAPSHOTS), "source_text") == [
        b.BAD_CODE
    ] * len(CASES)
    assert b.rows(audited.read(tables.ANALYSIS_REQUESTS), "status") == [
        "COMPLETED"
    ] * len(CASES)
    assert b.rows(audited.read(tables.WATCHER_STATE)) == [
        (1, b.START, len(CASES), b.NOW, "OK")
    ]
