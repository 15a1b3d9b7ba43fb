"""Tests that profile counts are the same whether rows are partitioned by run or distributed by key."""

from collections import defaultdict
from datetime import date
from random import Random

import pytest

from runaudit.operators import quality
from runaudit.operators.targets import Target
from runaudit.plans.customers import publish_trusted_ltv
from tests import builders as b

SCHEMA = "load string, shop int, item string, units double, counted date"
NAN = float("nan")


@pytest.fixture(scope="module")
def stock() -> list[tuple]:
    """Return synthetic rows with many small loads, one large load (ID "7" or "07"), nulls and duplicates."""
    rng = Random(3)
    return [
        (
            rng.choice(["7", "07", None, *(str(rng.randrange(300)) for _ in range(5))]),
            rng.choice([None, 1, 2]),
            rng.choice([None, "", "a", "b"]),
            rng.choice([None, NAN, -1.0, 2.0]),
            rng.choice([None, date(2025, 3, rng.randrange(1, 30))]),
        )
        for _ in range(2_000)
    ]


@pytest.mark.parametrize("rescan", [False, True])
@pytest.mark.parametrize("key", [("shop",), ("shop", "item")])
def test_profile_handles_null_and_duplicate_run_ids_and_keys(spark, stock, key, rescan):
    rows_by_load = defaultdict(list)
    for load_id, shop, item, units, count_date in stock:
        rows_by_load[None if load_id is None else int(load_id)].append(
            ((shop, item)[: len(key)], units, count_date)
        )
    expected = {}
    for load_id, rows in rows_by_load.items():
        keys, units, dates = zip(*rows)
        non_null_keys = [key_values for key_values in keys if None not in key_values]
        latest_date = max(filter(None, dates), default=None)
        expected[load_id] = (
            len(set(non_null_keys)),
            len(rows),
            len(rows) - len(non_null_keys),
            units.count(-1.0),
            latest_date,
        )

    target = Target("stock", key, "units", "counted", "load")
    actual = b.rows(
        quality.profile(
            spark.createDataFrame(stock, SCHEMA), target=target, rescan=rescan
        )
    )
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )


def test_profile_of_empty_table_with_and_without_run_column(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    for run_col, expected in (("load", []), (None, [(0, 0, 0, 0, None)])):
        target = Target("stock", ("item",), "units", run=run_col)
        assert b.rows(quality.profile(empty_df, target=target, rescan=True)) == expected


def test_runs_failing_quality_checks_do_not_overwrite_published_values(spark, lake_of):
    runs, events, outputs = [], [], []
    for job_id in range(40):
        (
            valid_run,
            duplicate_run,
            null_key_run,
            negative_run,
            incomplete_run,
            _empty_run,
        ) = run_ids = range(10 * job_id, 10 * job_id + 6)
        runs += [b.run(run_id, job_id) for run_id in run_ids] * 2
        events += [
            b.make_event(run_id, customer_id, 1.0)
            for run_id in run_ids
            for customer_id in (1, 1, 2, None)
        ]
        outputs += [
            b.output(valid_run, 1, 5.0),
            b.output(valid_run, 2, NAN),
            b.output(incomplete_run, 1),
        ]
        outputs += [
            b.output(run_id, customer_id)
            for run_id in (duplicate_run, null_key_run, negative_run)
            for customer_id in (1, 2)
        ]
        outputs += [
            b.output(duplicate_run, 1),
            b.output(null_key_run, None),
            b.output(negative_run, 3, -1.0),
        ]
    lake = lake_of(job_runs=runs, customer_events=events, customer_ltv=outputs)
    assert b.rows(publish_trusted_ltv(spark, lake)) == [
        (job_id, 1, 10 * job_id, 5.0, b.START.date()) for job_id in range(40)
    ]
