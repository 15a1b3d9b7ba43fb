"""Service tests for changing inputs, untruncated sources and patches, custom tables and policies, and health checks."""

from datetime import timedelta
from pathlib import Path

from runaudit.functions.scoring import Thresholds
from runaudit.jobs import lifetime_value, watcher
from runaudit.jobs.analyzer import REPORT_POLICIES, Analyzer
from runaudit.jobs.cycle import run_cycle
from runaudit.jobs.table_audit import TABLE_METRICS, audit_tables
from runaudit.operators.models import LiveModel, RecordedModel
from runaudit.operators.policies import Policy
from runaudit.operators.targets import Target
from runaudit.plans import quality, registry, reviews, runs, service
from runaudit.plans.common import build_replay_analyzer
from runaudit.sources import tables
from tests import builders as b

SOURCE_PATH = "/code/value.sql"


def overwrite_input_table(store, table, rows) -> None:
    b.write_rows(Path(store.lake.path(table)), table, rows)


def test_input_arriving_after_ltv_build_is_audited(store_of):
    store = store_of(
        job_runs=[b.run(2)],
        watched_jobs=[b.make_watched_job(1)],
        customer_events=[b.make_event(1, 1, 1.0)],
    )
    lifetime_value.build(store, store.lake.customer_events, run_id=1)
    overwrite_input_table(
        store,
        tables.CUSTOMER_EVENTS,
        [b.make_event(2, customer_id, 1.0) for customer_id in range(10)],
    )
    overwrite_input_table(
        store,
        tables.CUSTOMER_LTV,
        [b.output(2, customer_id) for customer_id in range(5)],
    )
    run_cycle(store, build_replay_analyzer(store), b.NOW)
    assert b.rows(
        store.read(tables.QUALITY_METRICS).filter("not passed"),
        "metric_key",
        "metric_value",
    ) == [("completeness", 0.5)]
    assert b.rows(store.read(tables.RUN_REPORTS), "verdict") == ["WARN"]
    assert store.read(tables.INVOCATION_LOG).isEmpty()


def test_cycle_does_not_read_or_rewrite_historical_partitions(store_of):
    job_runs = [
        b.run(n, end=b.timestamp_at(days=n), tasks=[b.task(SOURCE_PATH)])
        for n in (0, 1)
    ]
    store = store_of(
        job_runs=job_runs[:1],
        watched_jobs=[b.make_watched_job(1)],
        model_calls=[b.make_model_call(n, n) for n in (0, 1)],
    )
    run_cycle(store, build_replay_analyzer(store), b.NOW)
    historical_files = {
        file: file.read_bytes()
        for file in Path(store.root).glob(f"*/*/part={b.START.date()}/*.parquet")
    }
    assert len({file.parents[2] for file in historical_files}) == 6
    # Corrupt the files so that any attempt to read them fails.
    for file, content in historical_files.items():
        file.write_bytes(b"x" * len(content))

    overwrite_input_table(store, tables.JOB_RUNS, job_runs)
    run_cycle(store, build_replay_analyzer(store), b.NOW + timedelta(minutes=2))
    assert set(Path(store.root).glob(f"*/*/part={b.START.date()}/*.parquet")) == set(
        historical_files
    )
    for file, content in historical_files.items():
        file.write_bytes(content)
    assert b.rows(store.read(tables.RUN_REPORTS), "source_run_id") == [0, 1]
    assert b.rows(store.read(tables.ANALYSIS_REQUESTS), "status") == ["COMPLETED"] * 2


def test_review_does_not_truncate_long_source_or_patch(store_of):
    patch = b.make_fix_patch(SOURCE_PATH) + "\n+-- " + "x" * 25_000
    fail_reply = b.make_review_reply("FAIL", diff=patch)
    pass_reply = b.make_review_reply("PASS")
    store = store_of(
        job_runs=[b.run(1, tasks=[b.task(SOURCE_PATH)])],
        workspace_files=[
            b.make_source_file(SOURCE_PATH, "-- remark\n" * 6_000 + b.BAD_CODE)
        ],
        customer_ltv=[b.output(1, 1)],
        analysis_requests=[b.make_request(1)],
    )
    model = LiveModel(
        lambda prompt, _: fail_reply if "sum(abs(" in prompt else pass_reply, "reader"
    )
    Analyzer(Policy(), model).analyze(store, b.NOW)
    assert b.rows(store.read(tables.RUN_REPORTS), "score", "suggested_diff") == [
        (50, patch)
    ]


def test_each_run_is_reviewed_and_scored_by_its_routed_policy(store_of):
    lax_policy = (
        b.POLICY.replace("1.1.0", "lax").replace("0.99", "0.5").replace("Money", "Cash")
    )
    store = store_of(
        job_runs=[b.run(n, n) for n in (1, 2)],
        watched_jobs=[
            b.make_watched_job(1),
            b.make_watched_job(2, policy_version="lax"),
        ],
        workspace_files=[
            b.make_source_file("/policies/current.yml", b.POLICY),
            b.make_source_file("/policies/lax.yml", lax_policy),
        ],
        customer_events=[
            b.make_event(n, customer_id, 1.0) for n in (1, 2) for customer_id in (1, 2)
        ],
        customer_ltv=[b.output(n, 1) for n in (1, 2)],
        analysis_requests=[b.make_request(n, job_id=n) for n in (1, 2)],
    )
    Analyzer(
        None, LiveModel(lambda prompt, _: ("", int("Cash" in prompt), 0), "echo")
    ).analyze(store, b.NOW)
    assert b.rows(
        store.read(tables.RUN_REPORTS), "source_run_id", "policy_snapshot", "score"
    ) == [
        (1, b.POLICY, 15),
        (2, lax_policy, 0),
    ]
    assert b.rows(store.read(REPORT_POLICIES), "source_run_id", "policy_name") == [
        (1, "current"),
        (2, "lax"),
    ]
    assert b.rows(
        store.read(tables.INVOCATION_LOG), "source_run_id", "input_tokens"
    ) == [(1, 0), (2, 1)]


def test_target_with_custom_column_names_is_scored(spark, store_of, tmp_path):
    rows = [
        (1, "a", 1, 5, b.START),
        (1, "a", 2, 5, None),
        (2, "a", 1, -5, b.timestamp_at(days=-3)),
        (2, None, 1, 5, None),
    ]
    stock_df = spark.createDataFrame(
        rows, "load int, shop string, item int, units int, counted_at timestamp"
    )
    stock_df.write.parquet(str(tmp_path / "stock"))
    stock_df.createOrReplaceTempView("stock_by_name")
    path_target = Target(
        str(tmp_path / "stock"), ("shop", "item"), "units", "counted_at", run="load"
    )
    store = store_of(
        job_runs=[b.run(1), b.run(2)],
        analysis_requests=[b.make_request(1), b.make_request(2)],
    )
    Analyzer(
        Policy(), RecordedModel(store.lake.model_calls), target=path_target
    ).analyze(store, b.NOW)
    assert b.rows(store.read(tables.RUN_REPORTS), "source_run_id", "score") == [
        (1, 0),
        (2, 60),
    ]

    monthly_thresholds = Thresholds(max_freshness_days=30)
    view_target = Target(
        "stock_by_name",
        ("load", "item"),
        "units",
        "counted_at",
        thresholds=monthly_thresholds,
    )
    for _ in range(2):
        assert b.rows(audit_tables(store, [view_target], b.NOW)) == [
            ("stock_by_name", 0, 4, None, 24, 0, 1, 1, 30, "FAIL")
        ]
    assert store.read(TABLE_METRICS).count() == 4


def test_reads_tables_from_catalog_schema(spark, lake_of, tmp_path):
    lake = lake_of(watched_jobs=[b.make_watched_job(1)])
    spark.sql(f"CREATE SCHEMA delivered LOCATION '{tmp_path}/schema'")
    for table in (tables.WATCHED_JOBS, tables.JOB_CATALOG):
        lake.read(table).write.saveAsTable(f"delivered.{table.name}")
    assert b.rows(registry.registry_kpis(spark, "catalog:delivered")) == [(1, 1, 0, 1)]
    assert b.rows(service.bootstrap_tables(spark, "catalog:delivered"), "job_id") == [1]


def test_only_requests_for_unfinished_or_unknown_runs_are_stalled(spark, store_of):
    store = store_of(
        job_runs=[
            b.run(1),
            b.run(2),
            b.run(3, result=None, life_cycle_state="RUNNING"),
        ],
        watched_jobs=[b.make_watched_job(1)],
        analysis_requests=[
            b.make_request(2, "RUNNING", analyzer_run_id=999),
            b.make_request(3),
            b.make_request(4),
        ],
    )
    watcher.poll_once(store, b.NOW)
    assert service.stalled_requests(spark, store.as_lake(), b.NOW).isEmpty()
    stalled_df = service.stalled_requests(
        spark, store.as_lake(), b.NOW + timedelta(days=1)
    )
    assert b.rows(stalled_df, "source_run_id", "reason") == [
        (3, "unfinished_run"),
        (4, "unknown_run"),
    ]


def test_catch_up_skips_rejected_and_paused_jobs(spark, lake_of):
    lake = lake_of(
        job_runs=[b.run(n, n, b.timestamp_at(days=1)) for n in (1, 2, 3)],
        job_catalog=[b.job(1), b.job(3)],
        console_requests=[
            *(b.make_console_request(n, "register", job_id=n) for n in (1, 2, 3)),
            b.make_console_request(4, "update", job_id=3, enabled=False),
        ],
    )
    assert b.rows(service.catch_up_runs(spark, lake), "source_run_id") == [1]


def test_passing_run_with_no_readable_sources_counts_as_unreviewed(spark, lake_of):
    lake = lake_of(
        job_runs=[
            b.run(1, tasks=[b.task("/absent")]),
            b.run(2, tasks=[b.task("/absent"), b.task(SOURCE_PATH)]),
        ],
        workspace_files=[b.make_source_file(SOURCE_PATH, b.GOOD_CODE)],
        customer_ltv=[b.output(n, 1) for n in (1, 2)],
        model_calls=[
            b.make_model_call(n, n, b.make_review_reply("PASS")) for n in (1, 2)
        ],
    )
    assert b.rows(quality.unreviewed_passes(spark, lake)) == [
        (1, 1, "unreadable_sources")
    ]


def test_job_is_inactive_after_three_times_its_typical_run_interval(spark, lake_of):
    end_hours_by_job = {1: range(6), 2: range(0, 12, 2), 3: range(5)}
    lake = lake_of(
        job_runs=[
            b.run(100 * job_id + hour, job_id, b.timestamp_at(hours=hour))
            for job_id, hours in end_hours_by_job.items()
            for hour in hours
        ],
        watched_jobs=[b.make_watched_job(job_id) for job_id in end_hours_by_job],
    )
    inactive_df = runs.silent_jobs(spark, lake, b.timestamp_at(hours=16))
    assert b.rows(inactive_df, "job_id", "usual_gap_ms", "silent_ms") == [
        (1, 3_600_000, 11 * 3_600_000)
    ]


def test_review_agreement_compares_verdicts_with_inferred_ltv_formula(spark, lake_of):
    cases = [
        (3.0, "FAIL"),
        (3.0, "PASS"),
        (3.0, "PASS"),
        (1.0, "FAIL"),
        (1.0, "PASS"),
        (9.0, "FAIL"),
    ]
    lake = lake_of(
        customer_events=[
            b.make_event(n, 1, amount) for n in range(6) for amount in (2.0, -1.0)
        ],
        customer_ltv=[b.output(n, 1, ltv) for n, (ltv, _) in enumerate(cases)],
        model_calls=[
            b.make_model_call(n, n, b.make_review_reply(verdict))
            for n, (_, verdict) in enumerate(cases)
        ],
    )
    assert b.rows(reviews.review_agreement(spark, lake)) == [
        ("large", 5, 1, 2, 1, 1 / 2, 1 / 3)
    ]
