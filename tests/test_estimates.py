"""Tests that sketches stay within their error bounds and that sampling is unbiased."""

from collections import Counter
from random import Random

import pytest

from runaudit.plans import customers, runs, sql
from runaudit.sources.lake import Lake
from tests import builders as b
from tests.comparison import run_duckdb_query


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, select_sql: str) -> list[tuple]:
    result = run_duckdb_query(
        data_dir, sql.with_definitions(f"{select_sql} GROUP BY ALL ORDER BY ALL")
    )
    return [tuple(row.values()) for row in result.to_pylist()]


def assert_quantiles(estimates, probabilities, values) -> None:
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (probability + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (probability - 0.01) * len(
            values
        )


def test_customer_coverage_is_within_five_percent(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        """SELECT job_id, count(DISTINCT run_id), count(DISTINCT read_id), count(DISTINCT written_id)
        FROM runs LEFT JOIN (
            SELECT source_run_id, customer_id AS read_id FROM customer_events
            UNION ALL BY NAME SELECT source_run_id, customer_id AS written_id FROM customer_ltv
        ) ON source_run_id = run_id""",
    )
    for actual, expected in zip(
        b.rows(customers.approx_customer_coverage(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_duration_percentile_rank_error_is_within_one_percent(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        "SELECT job_id, dimension, list(value_ms) FROM phases WHERE succeeded AND value_ms >= 0",
    )
    for actual, (*key, values) in zip(
        b.rows(runs.approx_duration_percentiles(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:4] == (*key, len(values), max(values))
        assert_quantiles(actual[4:], (0.5, 0.9, 0.99), values)


def test_ltv_distribution_rank_error_is_within_one_percent(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        "SELECT source_run_id, list(ltv) FROM customer_ltv WHERE isfinite(ltv)",
    )
    for actual, (run_id, values) in zip(
        b.rows(customers.approx_ltv_distribution(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:4] == (run_id, len(values), min(values), max(values))
        assert_quantiles(actual[4:], (0.05, 0.5, 0.95), values)


def test_samples_up_to_twenty_rows_per_run_without_replacement(spark, data_dir):
    columns = ["source_run_id", "customer_id", "ltv", "as_of_date"]
    ltv_rows = Lake(spark, data_dir).customer_ltv.select(columns).collect()
    sample_df = customers.sample_outputs(spark, data_dir).checkpoint()
    row_counts = sorted(Counter(row.source_run_id for row in ltv_rows).items())
    expected = [
        (run_id, i + 1, row_count)
        for run_id, row_count in row_counts
        for i in range(min(row_count, 20))
    ]
    assert b.rows(sample_df, "source_run_id", "sample_no", "run_rows") == expected
    assert Counter(map(repr, sample_df.select(columns).collect())) <= Counter(
        map(repr, ltv_rows)
    )


def test_sampling_is_unbiased_for_ids_and_duplicates_and_ignores_row_order(
    spark, lake_of
):
    ltv_rows = [
        b.output(run_id, customer_id)
        for run_id in range(150)
        for customer_id in [*range(100), *[None] * 100]
    ]
    lakes = [
        lake_of(customer_ltv=rows)
        for rows in (ltv_rows, Random(1).sample(ltv_rows, len(ltv_rows)))
    ]
    columns = ["source_run_id", "sample_no", "customer_id"]
    samples = [
        b.rows(customers.sample_outputs(spark, lake.folder), *columns) for lake in lakes
    ]
    assert samples[0] == samples[1]
    sampled_ids = [
        customer_id for *_, customer_id in samples[0] if customer_id is not None
    ]
    duplicates_per_run = Counter(
        run_id for run_id, _, customer_id in samples[0] if customer_id is None
    )
    assert sum(sampled_ids) / len(sampled_ids) == pytest.approx(49.5, abs=3)
    assert duplicates_per_run.total() / len(samples[0]) == pytest.approx(0.5, abs=0.04)
    assert len(duplicates_per_run) == 150 and max(duplicates_per_run.values()) < 20
