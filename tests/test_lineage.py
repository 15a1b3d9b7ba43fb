"""Tests for lineage traversal over long chains, cycles and jobs that read their own output."""

from runaudit.operators import lineage as operators
from runaudit.plans import lineage
from tests import builders as b


def make_job_cycle(length: int) -> list[dict]:
    return [
        b.job(n, input_tables=[f"T{n}"], output_tables=[f"t{(n + 1) % length}"])
        for n in range(length)
    ]


def test_downstream_impact_traverses_long_cycle_once(spark, lake_of):
    lake = lake_of(
        job_catalog=make_job_cycle(30),
        run_reports=[b.make_report(1, 0, verdict="FAIL")],
        watched_jobs=[b.make_watched_job(29)],
    )
    assert b.rows(lineage.downstream_impact(spark, lake.folder)) == [
        (0, n, n, n == 29) for n in range(1, 30)
    ]


def test_writers_of_shared_table_are_traversed_as_one_group(
    spark, lake_of, monkeypatch
):
    writers = [b.job(n, output_tables=["hub", f"unread {n}"]) for n in range(900)]
    readers = [b.job(n, input_tables=["hub"]) for n in range(1_000, 1_900)]
    lake = lake_of(
        job_catalog=writers + readers,
        watched_jobs=[b.make_watched_job(n) for n in range(1_000, 1_900)],
    )
    traversals = []
    original_downstream = operators.downstream
    monkeypatch.setattr(
        operators,
        "downstream",
        lambda *args: traversals.append(original_downstream(*args)) or traversals[-1],
    )
    assert b.rows(lineage.unwatched_upstream_jobs(spark, lake)) == [
        (n, 900, 1) for n in range(900)
    ]
    assert traversals[0].count() == 900


def test_root_cause_is_found_at_any_depth(spark, lake_of):
    failures = [
        b.run(n, n % 7, b.timestamp_at(hours=24 * n), "FAILED") for n in range(300)
    ]
    failure_outside_window = b.run(
        300, 300 % 7, b.timestamp_at(hours=24 * 300, milliseconds=1), "FAILED"
    )
    root_causes_df = lineage.upstream_root_causes(
        spark,
        lake_of(
            job_catalog=make_job_cycle(7), job_runs=[*failures, failure_outside_window]
        ).folder,
    )
    assert b.rows(root_causes_df, "run_id", "root_run_id", "depth") == [
        *((n, 0, n) for n in range(300)),
        (300, 300, 0),
    ]


def test_root_cause_ignores_self_dependencies(spark, lake_of):
    catalog = [
        b.job(1, output_tables=["shared"]),
        b.job(2, input_tables=["shared"], output_tables=["shared"]),
    ]
    job_end_hours = [(1, 0), (2, 0), (2, 1), (2, 2), (1, 3), (2, 3), (2, 4)]
    failures = [
        b.run(n, job_id, b.timestamp_at(hours=hours), "FAILED")
        for n, (job_id, hours) in enumerate(job_end_hours)
    ]
    root_causes_df = lineage.upstream_root_causes(
        spark, lake_of(job_catalog=catalog, job_runs=failures).folder
    )
    assert [cause for _, cause in b.rows(root_causes_df, "run_id", "cause_run_id")] == [
        None,
        None,
        0,
        0,
        None,
        0,
        4,
    ]
