"""End-to-end CLI tests, from installation to report publishing."""

import json

import pytest

from runaudit import cli
from tests import builders as b


def test_publishes_report_for_ingested_starter_job_run(spark, lake_of, tmp_path):
    lake = lake_of(
        job_catalog=[b.job(1, tags=["starter"])],
        workspace_files=[
            b.make_source_file(
                "/policies/current.yml", b.POLICY.replace("medium: 30", "medium: 10")
            )
        ],
        customer_events=[b.make_event(5, 7, 3.0), b.make_event(5, 8, -3.0)],
    )
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "runs.json").write_text(json.dumps(b.run(5), default=str))

    def run_cli(*args) -> None:
        cli.main(
            [
                *map(str, args),
                "--data",
                lake.folder,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )

    run_cli("install", "--locale", "en")
    run_cli("build-ltv", 5)
    run_cli("ingest", tmp_path / "exports")
    run_cli("cycle", "--now", "2025-04-01")
    run_cli("export", tmp_path / "documents")
    run_cli("stream", "customer-values", "--files-per-batch", 1)
    run_cli("show", "customer_values", "--output", tmp_path / "values")

    (report,) = (
        json.loads(path.read_text())
        for path in (tmp_path / "documents").glob("*/*.json")
    )
    assert (report["source_run_id"], report["report_locale"]) == (5, "en")
    assert (report["score"], report["verdict"]) == (15, "FAIL")
    assert b.rows(
        spark.read.parquet(str(tmp_path / "values")), "customer_id", "ltv"
    ) == [(7, 3.0), (8, -3.0)]


def test_queries_and_lookups_read_persisted_cycle_output(
    spark, lake_of, tmp_path, capsys
):
    lake = lake_of(
        job_runs=[b.run(5)],
        job_catalog=[b.job(1), b.job(2, job_name="Ledger")],
        watched_jobs=[b.make_watched_job(1)],
        run_reports=[b.make_report(4)],
        workspace_files=[b.make_source_file("/policies/current.yml", b.POLICY)],
        customer=[{"c_custkey": 1, "c_acctbal": -1.0}],
    )
    target = json.dumps(
        {"table": "customer", "key": ["c_custkey"], "measure": "c_acctbal"}
    )

    def run_cli(*args) -> str:
        cli.main(
            [
                *args,
                "--data",
                lake.folder,
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--now",
                "2025-04-01",
            ]
        )
        return capsys.readouterr().out

    run_cli("cycle", "--routed", "--target", target)
    run_cli(
        "query",
        "latest_reports",
        "--set",
        "limit=1",
        "--output",
        str(tmp_path / "latest"),
    )
    assert b.rows(spark.read.parquet(str(tmp_path / "latest")), "source_run_id") == [5]
    (report,) = map(json.loads, run_cli("report", "5", "99").splitlines())
    assert (report["score"], [metric["passed"] for metric in report["metrics"]]) == (
        15,
        [True, True, False],
    )
    search_output = run_cli("query", "search_jobs", "--set", 'terms=["ledg"]')
    assert "Ledger" in search_output and "Job number" not in search_output
    assert "WARN" in run_cli("audit-tables", target) and "newest_run_id" in run_cli(
        "jobs"
    )
    assert "analysis_requests/00000001" in run_cli("superseded")
    with pytest.raises(SystemExit, match="takes limit, not colour"):
        run_cli("query", "latest_reports", "--set", "colour=1")


def test_analyze_exits_on_invalid_policy(lake_of, tmp_path):
    lake = lake_of(
        workspace_files=[
            b.make_source_file("/policies/current.yml", b.POLICY.replace("0.99", "99"))
        ]
    )
    with pytest.raises(SystemExit, match="bad_threshold"):
        cli.main(["analyze", "--data", lake.folder, "--warehouse", str(tmp_path)])


def test_query_prints_results(lake_of, capsys):
    cli.main(
        [
            "query",
            "registry_kpis",
            "--data",
            lake_of(watched_jobs=[b.make_watched_job(1)]).folder,
        ]
    )
    assert "inaccessible_jobs" in capsys.readouterr().out
