"""Tests that the task timeline rollup is the same whether or not a run is split across partitions."""

import pytest

from runaudit.plans.runs import rollup_task_timeline
from tests import builders as b

# (task key, start second, end second, result state). The duplicates, gaps and reversed intervals are synthetic.
SLICES = [
    (None, 0, 99, "SUCCESS"),
    ("", None, None, None),
    *[("load", 20, 50, "FAILED")] * 3,
    ("load", 20, 50, "CANCELED"),
    ("load", 25, 30, None),
    ("load", 40, 60, None),
    ("load", 80, 90, "FAILED"),
    ("load", 85, 90, "SUCCESS"),
    *[("open", None, 15, "FAILED"), ("open", 12, None, "SUCCESS")] * 2,
    ("open", 13, 18, None),
    ("reversed", 30, 25, "FAILED"),
    ("stage", 10, 14, None),
]
EXPECTED_TASKS = [
    ("", None, None, None, 0, 0, None),
    ("load", 20, 90, 10_000, 50_000, 4, "SUCCESS"),
    ("open", 12, 18, 2_000, 3_000, 2, "FAILED"),
    ("reversed", 30, 25, 20_000, 0, 1, "FAILED"),
    ("stage", 10, 14, 0, 4_000, 0, None),
]


def at(offset_seconds: int | None):
    return None if offset_seconds is None else b.timestamp_at(seconds=offset_seconds)


# With a single run, partition boundaries fall between its slices. With many runs, most stay in one partition.
@pytest.mark.parametrize("others", [0, 200])
def test_rollup_handles_duplicate_overlapping_and_incomplete_slices(
    spark, lake_of, others
):
    run_keys = [
        (None, None),
        *((job_id, run_id) for job_id in (None, 1) for run_id in range(others)),
    ]
    slices = [
        dict(
            job_id=job_id,
            run_id=run_id,
            task_key=task_key,
            period_start=at(start),
            period_end=at(end),
            result_state=result_state,
        )
        for task_key, start, end, result_state in reversed(SLICES)
        for job_id, run_id in run_keys
    ]
    assert b.rows(rollup_task_timeline(spark, lake_of(run_timeline=slices))) == [
        (*run_key, task_key, at(start), at(end), *aggregates)
        for run_key in run_keys
        for task_key, start, end, *aggregates in EXPECTED_TASKS
    ]


def test_busy_time_is_rounded_only_after_summing_slice_durations(spark, lake_of):
    intervals = [
        (
            b.timestamp_at(seconds=second),
            b.timestamp_at(seconds=second, microseconds=600),
        )
        for second in range(101)
    ]
    slices = [
        dict(job_id=1, run_id=1, task_key="load", period_start=start, period_end=end)
        for start, end in intervals
    ]
    assert b.rows(
        rollup_task_timeline(spark, lake_of(run_timeline=slices)), "busy_ms"
    ) == [60]
