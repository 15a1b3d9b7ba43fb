"""Tests for batch job outputs, input validation and idempotency."""

import json
from datetime import timedelta

import pytest

from runaudit.jobs import (
    ingestion,
    installer,
    lifetime_value,
    publishing,
    registration,
    watcher,
)
from runaudit.operators import edits, policies, snapshots
from runaudit.sources import tables
from runaudit.sources.exports import ReportDocuments
from tests import builders as b


@pytest.mark.parametrize("name", ["bad-name", "", "a.b", "../up", "größe", "name\n"])
def test_open_schema_rejects_invalid_names(lake_of, tmp_path, name):
    with pytest.raises(ValueError, match="schema name"):
        installer.open_schema(lake_of(), str(tmp_path), name)


def test_install_creates_all_tables_and_preserves_data_on_rerun(lake_of, tmp_path):
    lake = lake_of(
        job_catalog=[
            b.job(1, tags=["starter"]),
            b.job(8, workload="watcher"),
            b.job(9, workload="analyzer"),
        ],
        watched_jobs=[b.make_watched_job(1, enabled=False, policy_version="mine")],
        run_reports=[b.make_report(5)],
    )
    store = installer.open_schema(lake, str(tmp_path), "audit_2")
    for locale in ("ko", "en"):
        installer.install(
            store, installer.select_starter_jobs(lake.job_catalog), b.NOW, locale
        )

    assert all(
        store.exists(table)
        for table in (*tables.SERVICE_TABLES, *tables.CUSTOMER_TABLES)
    )
    assert b.rows(store.read(tables.RUN_REPORTS), "source_run_id") == [5]
    registry = store.read(tables.WATCHED_JOBS)
    assert b.rows(registry, "status", "policy_version", "added_by") == [
        ("ACTIVE", "mine", "someone")
    ]
    settings = dict(
        b.rows(store.read(tables.APP_SETTINGS), "setting_key", "setting_value")
    )
    assert settings == {
        "default_report_locale": "en",
        "watcher_job_id": "8",
        "analysis_job_id": "9",
    }
    assert installer.get_installed_locale(store) == "en"
    with pytest.raises(ValueError, match="locale"):
        installer.install(store, lake.job_catalog, b.NOW, "fr")


def test_superseded_policy_is_retained_as_inactive(store, lake_of):
    new_policy = b.POLICY.replace("1.1.0", "2.0")
    for text, now in ((b.POLICY, b.START), (new_policy, b.NOW)):
        policy_texts = {"current": text, "copy": text, "invalid": ""}
        files = [
            b.make_source_file(f"/policies/{name}.yml", content)
            for name, content in policy_texts.items()
        ]
        installer.store_policies(
            store, policies.parse(lake_of(workspace_files=files).workspace_files), now
        )
    stored_versions = b.rows(store.read(tables.POLICY_VERSIONS).drop("policy_hash"))
    assert stored_versions == [
        ("1.1.0", b.POLICY, False, b.START),
        ("2.0", new_policy, True, b.NOW),
    ]


def test_poll_advances_cursor_by_end_time_then_id_and_is_idempotent(store_of):
    end_times = {
        11: b.START,
        3: b.timestamp_at(milliseconds=1),
        10: b.START,
        9: b.START,
        99: b.timestamp_at(milliseconds=-1),
    }
    store = store_of(
        job_runs=[
            *(b.run(run_id, end=end) for run_id, end in end_times.items()),
            b.run(50, job_id=2),
        ],
        watched_jobs=[b.make_watched_job(1), b.make_watched_job(2, enabled=False)],
        watcher_state=[b.make_cursor(1, b.START, 10)],
    )
    watcher.poll_once(store, b.NOW, analyzer_run_id=777)
    queued = b.rows(store.read(tables.ANALYSIS_REQUESTS))
    assert queued == [
        (run_id, 1, "unknown", "ko", "RUNNING", 777, b.NOW, b.NOW, None)
        for run_id in (3, 11)
    ]
    assert b.rows(store.read(tables.WATCHER_STATE)) == [
        (1, end_times[3], 3, b.NOW, "OK")
    ]

    watcher.poll_once(store, b.NOW + timedelta(minutes=2))
    assert b.rows(store.read(tables.ANALYSIS_REQUESTS)) == queued


def test_request_fails_only_when_analyzer_terminates_unsuccessfully(store_of):
    analyzer_runs = [
        b.run(1, result="FAILED", state_message="out of memory"),
        b.run(2, result=None, life_cycle_state="SKIPPED"),
        b.run(3),
        b.run(4, result=None, life_cycle_state="RUNNING"),
    ]
    requests = [
        b.make_request(10 + run_id, "RUNNING", analyzer_run_id=run_id)
        for run_id in range(1, 6)
    ]
    store = store_of(job_runs=analyzer_runs, analysis_requests=requests)
    watcher.poll_once(store, b.NOW)
    assert b.rows(
        store.read(tables.ANALYSIS_REQUESTS), "source_run_id", "status", "error"
    ) == [
        (11, "FAILED", "out of memory"),
        (12, "FAILED", "Analyzer terminated without a report"),
        *((run_id, "RUNNING", None) for run_id in (13, 14, 15)),
    ]


def test_repair_queue_is_idempotent(store_of):
    store = store_of(
        analysis_requests=[b.make_request(1, "FAILED")],
        run_reports=[b.make_report(1), b.make_report(2)],
    )
    assert [watcher.repair_queue(store, b.NOW).count() for _ in range(2)] == [1, 0]


def test_ingestion_quarantines_malformed_lines_and_deduplicates_runs(store, tmp_path):
    def make_line(run_id: int, **overrides) -> str:
        return json.dumps(
            {**b.run(run_id), "listed_at": "2025-03-08T12:00:00.000123Z", **overrides}
        )

    # These lines are intentionally malformed.
    malformed_lines = [
        make_line(3)[:40],
        make_line(4) + make_line(5),
        make_line(6, end_ms="soon"),
        make_line(7, tasks=[1]),
        make_line(8, job_id=None),
        "null",
    ]
    message = 'He said "안녕"\r\n\N{LINE SEPARATOR}😀'
    valid_lines = [make_line(1, state_message=message), make_line(2, state_message="")]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "runs.json").write_text(
        "\n".join([*valid_lines, "", *malformed_lines, *valid_lines, *malformed_lines])
    )

    for _ in range(2):
        ingestion.ingest_runs(store, str(tmp_path / "exports"))
    listed_at = b.timestamp_at(microseconds=123)
    runs = store.read(tables.JOB_RUNS)
    assert b.rows(runs, "run_id", "state_message", "listed_at") == [
        (1, message, listed_at),
        (2, "", listed_at),
    ]
    assert b.rows(store.read(ingestion.MALFORMED_LINES), "broken_line") == sorted(
        malformed_lines
    )


def test_ingestion_upserts_latest_run_state(store, tmp_path):
    running = b.run(
        1,
        result=None,
        life_cycle_state="RUNNING",
        end_ms=0,
        listed_at=b.timestamp_at(hours=-1),
    )
    for index, record in enumerate([running, b.run(1), running]):
        (tmp_path / f"{index}.json").write_text(json.dumps(record, default=str))
        ingestion.ingest_runs(store, str(tmp_path / f"{index}.json"))
    assert b.rows(store.read(tables.JOB_RUNS), "life_cycle_state") == ["TERMINATED"]


def test_ingested_files_decode_to_original_text(store, tmp_path):
    file_contents = {
        "/policies/current.yml": b.POLICY,
        "/teams/a b/사본 100%.sql": b.GOOD_CODE * 5,
    }
    file_contents |= {
        "/_helpers.py": "a",
        "/_lib/b.py": "b",
        "/teams/__init__.py": "",
        "/.hidden": "c",
        "/plain.gz": "d",
    }
    for path, text in (file_contents | {"/.git/HEAD": "not code"}).items():
        file = tmp_path / "checkout" / path.lstrip("/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
    ingestion.ingest_code(store, f"{tmp_path}/checkout/")
    assert (
        dict(b.rows(snapshots.decode_files(store.read(tables.WORKSPACE_FILES))))
        == file_contents
    )


def test_policy_uses_defaults_for_missing_or_invalid_settings(lake_of):
    text = (
        b.POLICY.replace("high: 60", "high: 45.5").replace("0.99", "high")
        + "durations:\n  baseline_runs: 7\n"
    )
    policy = policies.load(
        lake_of(
            workspace_files=[b.make_source_file("/policies/next.yml", text)]
        ).workspace_files,
        "next",
    )
    assert (
        policy.thresholds.high,
        policy.thresholds.min_completeness,
        policy.problem,
    ) == (45.5, 0.99, "bad_threshold")
    assert (policy.baseline.baseline_runs, policy.baseline.min_history) == (7, 5)


def test_ltv_build_is_idempotent_and_preserves_other_runs(store_of):
    store = store_of(
        customer_events=[
            b.make_event(7, 1, 0.1),
            b.make_event(8, 1, 0.2),
            b.make_event(8, 2, 5.0),
            b.make_event(8, 2, -7.5),
        ],
        customer_ltv=[b.output(1, 99, 3.0), b.output(2, 99, 4.0)],
    )
    for _ in range(2):
        lifetime_value.build(store, store.lake.customer_events, run_id=1)
    ltv_df = store.read(tables.CUSTOMER_LTV)
    assert b.rows(ltv_df, "source_run_id", "customer_id", "ltv") == [
        (1, 1, 0.3),
        (1, 2, -2.5),
        (2, 99, 4.0),
    ]
    assert store.read(tables.CUSTOMER_EVENTS).count() == 4
    with pytest.raises(ValueError, match="scenario"):
        lifetime_value.build(store, store.lake.customer_events, 1, "unheard of")


def test_rerun_overwrites_partial_output_and_clears_runs_without_input(store_of):
    store = store_of(
        job_runs=[
            b.run(1, result="FAILED", scenario="stale"),
            b.run(2, result="FAILED"),
            b.run(3),
        ],
        customer_events=[b.make_event(1, 5, 2.0), b.make_event(3, 5, 9.0)],
        customer_ltv=[b.output(run_id, 6) for run_id in (1, 2, 3)],
    )
    for _ in range(2):
        lifetime_value.rerun_unsuccessful(store)
    ltv_df = store.read(tables.CUSTOMER_LTV)
    assert b.rows(ltv_df, "source_run_id", "customer_id", "scenario") == [
        (1, 5, "stale"),
        (3, 6, None),
    ]


def test_union_of_clean_and_quarantined_rows_equals_input(store_of):
    invalid_rows = [
        b.output(1, None),
        b.output(1, 2),
        b.output(1, 2),
        b.output(1, 3, -1.0),
    ]
    store = store_of(customer_ltv=[*invalid_rows, b.output(1, 4, None), b.output(2, 2)])
    quarantined_df = publishing.quarantine(store).select(tables.CUSTOMER_LTV.columns)
    assert quarantined_df.count() == len(invalid_rows)
    assert b.rows(quarantined_df.union(store.read(publishing.CLEAN_LTV))) == b.rows(
        store.lake.customer_ltv
    )


def test_edits_are_validated_in_order_audited_and_applied_once(store_of):
    # The email address is synthetic test data.
    requests = [
        b.make_console_request(1, "update", job_id=202, enabled=False),
        b.make_console_request(
            2, "register", job_id=202, policy_version=" finance-2.1 "
        ),
        b.make_console_request(3, "update", job_id=202, policy_version="not a version"),
        b.make_console_request(
            4, "update", job_id=202, enabled=False, email="ops@example.org"
        ),
        b.make_console_request(5, "update", job_id=7, policy_version="v2"),
        b.make_console_request(6, "update", job_id=7, enabled=False),
        b.make_console_request(7, "update", job_id=7, policy_version="v3"),
    ]
    catalog = [b.job(202, job_name="Ledger")]
    store = store_of(
        console_requests=requests,
        job_catalog=catalog,
        watched_jobs=[b.make_watched_job(7)],
    )
    for step in ("monday", "tuesday"):
        registration.apply_edits(store.once(step), store.lake.console_requests)
    with pytest.raises(ValueError, match="named step"):
        registration.apply_edits(store, store.lake.console_requests)

    registry = b.rows(
        store.read(tables.WATCHED_JOBS),
        "job_id",
        "job_name",
        "status",
        "policy_version",
    )
    assert registry == [
        (7, "old name", "PAUSED", "v3"),
        (202, "Ledger", "PAUSED", "finance-2.1"),
    ]
    rejected_edits = b.rows(
        store.read(registration.REJECTED_EDITS), "request_id", "reason"
    )
    assert rejected_edits == [(1, "not_watched"), (3, "bad_version"), (5, "no_access")]
    audit_log = sorted(
        store.read(tables.AUDIT_LOG).collect(), key=lambda event: event.request_id
    )
    assert [event.action for event in audit_log] == [
        "REGISTERED",
        "PAUSED",
        "PAUSED",
        "POLICY_UPDATED",
    ]
    assert len({event.event_id for event in audit_log}) == 4
    assert [
        (event.actor, json.loads(event.details_json)) for event in audit_log[:2]
    ] == [
        (
            "app-service-principal",
            {"job_name": "Ledger", "policy_version": "finance-2.1"},
        ),
        ("ops@example.org", {"policy_version": "finance-2.1", "enabled": False}),
    ]


@pytest.mark.parametrize(("limit", "length"), [(-5, 1), (4, 4), (1_000, 100)])
def test_get_latest_events_clamps_limit_and_tolerates_malformed_details(
    spark, limit, length
):
    details = [None, "", "{cut", '{"policy_version": "v1"}']
    events = [
        (str(index), index, 1, "PAUSED", "ann", details[index % 4], b.START)
        for index in range(120)
    ]
    latest_df = edits.get_latest_events(
        spark.createDataFrame(events, tables.AUDIT_LOG.ddl), limit
    )
    expected = [
        (index + 1, 119 - index, None if index % 4 else "v1") for index in range(length)
    ]
    assert b.rows(latest_df, "position", "request_id", "policy_version") == expected


def test_documents_nest_evidence_omit_model_errors_and_support_lookup_by_run(
    lake_of, tmp_path
):
    evidence = [
        {
            "source": "quality_metrics",
            "metric": "negative_ltv",
            "value": 2,
            "threshold": 0,
            "passed": False,
        },
        {"source": "llm", "metric": "fallback", "value": "internal trace"},
        {
            "source": "quality_metrics",
            "metric": "completeness",
            "value": 1,
            "threshold": 0.99,
            "passed": True,
        },
    ]
    created_at = b.timestamp_at(microseconds=5)
    lake = lake_of(
        run_reports=[
            b.make_report(n, evidence_json=json.dumps(evidence), created_at=created_at)
            for n in range(40)
        ]
    )
    documents = ReportDocuments(lake.spark, str(tmp_path / "documents"), shards=4)
    documents.publish(lake.run_reports)

    (document,) = documents.find(17).toArrow().to_pylist()
    assert (
        document["source_run_id"],
        document["created_at"],
        len(document["evidence"]),
    ) == (17, created_at, 2)
    assert [check["metric"] for check in document["checks"]] == [
        "completeness",
        "negative_ltv",
    ]
    assert documents.find(99).isEmpty()
    file_contents = [
        path.read_text() for path in (tmp_path / "documents").glob("shard=*/*.json")
    ]
    assert sum(text.count("\n") for text in file_contents) == 40 and not any(
        "internal trace" in text for text in file_contents
    )
