"""Tests that sliced window operators match a per-key Python reference implementation and split hot keys."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from runaudit.operators import ordered
from tests import builders as b


@pytest.fixture(scope="module")
def entries() -> list[tuple]:
    """Return skewed rows: a hot key with many tied times, a null key, rare keys and a long range of null values."""
    rng = Random(7)
    rows = []
    for row_id in range(1_500):
        key = rng.choice(["hot", "hot", "hot", None, f"small {rng.randrange(60)}"])
        time = rng.choice([0, rng.randrange(100)])
        rows.append(
            (
                key,
                time,
                row_id,
                (
                    None
                    if 20 < time < 70 or rng.random() < 0.3
                    else rng.randrange(-50, 50)
                ),
            )
        )
    return sorted(rows, key=lambda entry: entry[1:3])


@pytest.fixture(scope="module")
def table(spark, entries):
    return (
        spark.createDataFrame(entries, "key string, time int, id int, value int")
        .repartition(3)
        .checkpoint()
    )


def collect_preceding_values(entries) -> dict[int, list[int]]:
    values_by_key = defaultdict(list)
    preceding_by_id = {}
    for key, _, row_id, value in entries:
        preceding_by_id[row_id] = list(values_by_key[key])
        values_by_key[key] += [] if value is None else [value]
    return dict(sorted(preceding_by_id.items()))


def test_aggregates_over_preceding_rows(table, entries):
    aggregates = {
        "sum": ordered.total("value"),
        "top": ordered.running_max("value"),
        "last": ordered.last_non_null("value"),
    }
    result = ordered.with_preceding(table, ["key"], ["time", "id"], **aggregates)
    assert b.rows(result, "id", *aggregates) == [
        (row_id, sum(values), max(values, default=None), values[-1] if values else None)
        for row_id, values in collect_preceding_values(entries).items()
    ]


def test_slice_ids_are_ordered_for_split_keys_and_null_otherwise(table):
    result = ordered.with_preceding(
        table, ["key"], ["time", "id"], "part", top=ordered.running_max("value")
    )
    slice_ids_by_key = defaultdict(list)
    for key, _, _, slice_id in b.rows(result, "key", "time", "id", "part"):
        slice_ids_by_key[key].append(slice_id)
    split_key_slices = [
        slice_ids for slice_ids in slice_ids_by_key.values() if set(slice_ids) != {None}
    ]
    assert len(set(slice_ids_by_key["hot"])) > 1 and len(split_key_slices) < len(
        slice_ids_by_key
    )
    assert all(slice_ids == sorted(slice_ids) for slice_ids in split_key_slices)


@pytest.mark.parametrize("count", [1, 20, 90])
def test_preceding_values_span_multiple_slices(table, entries, count):
    result = ordered.with_preceding_values(
        table, ["key"], ["time", "id"], F.col("value"), count, "recent"
    )
    assert b.rows(result, "id", "recent") == [
        (row_id, values[-count:])
        for row_id, values in collect_preceding_values(entries).items()
    ]


def test_global_row_numbers(table, entries):
    result = ordered.with_row_number(table, ["time", "id"])
    assert b.rows(result, "position", "id") == [
        (position, entry[2]) for position, entry in enumerate(entries, start=1)
    ]


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join(table, entries, inclusive):
    order_cols = ("time", "id")
    result = ordered.as_of_join(
        table,
        table,
        ["key"],
        order_cols,
        order_cols,
        inclusive=inclusive,
        seen=ordered.last_non_null("value"),
    )

    def get_value_as_of(key, time):
        values = [
            entry[3]
            for entry in entries
            if entry[0] == key and entry[1] < time + inclusive
        ]
        return next((value for value in reversed(values) if value is not None), None)

    assert dict(b.rows(result, "id", "seen")) == {
        row_id: get_value_as_of(key, time) for key, time, row_id, _ in entries
    }


def test_exact_percentiles(table, entries):
    result = b.rows(
        ordered.exact_percentiles(
            table, ["key"], "value", low=0.0, mid=0.5, high=0.95, top=1.0
        )
    )
    assert {row[0] for row in result} == {
        entry[0] for entry in entries if entry[3] is not None
    }
    for key, *percentiles in result:
        values = [
            entry[3] for entry in entries if entry[0] == key and entry[3] is not None
        ]
        assert percentiles == pytest.approx(np.quantile(values, [0.0, 0.5, 0.95, 1.0]))


def test_row_number_handles_empty_input(table):
    assert ordered.with_row_number(table.filter("id < 0"), ["id"]).count() == 0
