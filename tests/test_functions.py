"""Tests for column expressions against plain Python equivalents and hand-computed values."""

import base64
import math
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from runaudit.functions import clock, evidence, numbers, settings, text
from tests import builders as b


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type: str = "string") -> list:
        df = spark.createDataFrame(
            list(enumerate(values)), f"place int, value {data_type}"
        )
        return [
            result
            for _, result in b.rows(
                df.select("place", expression(F.col("value")).alias("result"))
            )
        ]

    return evaluate_expression


def test_trimming_removes_only_unicode_whitespace(evaluate):
    expected = "\N{ZERO WIDTH SPACE}a b\x1f"
    padded = f"\N{IDEOGRAPHIC SPACE}\r\n{expected}\N{NO-BREAK SPACE}\t"
    assert evaluate(text.trimmed, [padded, text.WHITESPACE, None]) == [
        expected,
        "",
        None,
    ]


def test_only_padded_base64_is_accepted(evaluate):
    valid = ["", "QQ==", "QUI=", "QUJD"]
    invalid = ["QQ", "Q===", "QQ==QQ==", "QUI\n", "QU-_", "QUé"]
    assert evaluate(text.is_base64, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_invalid_utf8_replacement_matches_python(evaluate):
    rng = Random(5)
    samples = [
        bytes(rng.choices(b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff", k=5))
        for _ in range(500)
    ]
    decoded = evaluate(
        text.base64_text, [base64.b64encode(sample).decode() for sample in samples]
    )
    assert decoded == [sample.decode(errors="replace") for sample in samples]


def test_dates_and_durations_do_not_depend_on_session_time_zone(evaluate):
    assert evaluate(
        lambda micros: clock.utc_date(F.timestamp_micros(micros)), [-1, 0], "bigint"
    ) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    end_times = [
        b.timestamp_at(days=2, microseconds=1_999),
        b.timestamp_at(microseconds=-1_999),
    ]
    durations_ms = evaluate(
        lambda end: clock.millis_between(clock.timestamp_literal(b.START), end),
        end_times,
        "timestamp",
    )
    assert durations_ms == [2 * 86_400_000 + 1, -1]
    with pytest.raises(ValueError, match="time zone"):
        clock.timestamp_literal(datetime(2025, 4, 1))


def test_money_sum_matches_decimal_sum_and_rounds_half_away_from_zero(spark):
    rng = Random(2)
    decimal_amounts = [
        Decimal(rng.randrange(-(10**11), 10**11)) / 100 for _ in range(2_000)
    ]
    groups = [
        list(map(float, decimal_amounts)),
        [1.005],
        [-1.0, -0.005],
        [None],
        [1.0, math.inf],
        [1.0, math.nan],
    ]
    amounts_df = spark.createDataFrame(
        [(n, amount) for n, group in enumerate(groups) for amount in group],
        "n int, x double",
    )
    *totals, nan_total = [
        total
        for _, total in b.rows(
            amounts_df.groupBy("n").agg(numbers.money_sum("x").alias("total"))
        )
    ]
    assert totals == [
        float(sum(decimal_amounts)),
        1.01,
        -1.01,
        None,
        math.inf,
    ] and math.isnan(nan_total)


def test_median_and_median_absolute_deviation(evaluate):
    actual = evaluate(
        numbers.median_and_mad,
        [[9, 1, 2], [1, 2, 4, 100], [5] * 6, []],
        "array<bigint>",
    )
    assert [tuple(stats.values()) for stats in actual] == [
        (2, 1),
        (3, 1.5),
        (5, 0),
        (None, None),
    ]


def test_number_setting_uses_first_occurrence_and_requires_plain_decimal(evaluate):
    policies = [
        '  high: "60"\r\nhigh: 1',
        "high:\nhigh: 1",
        "# high: 1\n\thigh:0.5 ",
        "high: .5",
        "thigh: 1",
    ]
    assert evaluate(
        lambda policy: settings.number_setting(policy, "high"), policies
    ) == [60, None, 0.5, None, None]


def test_evidence_parsing_rejects_malformed_input_and_does_not_coerce_types(evaluate):
    malformed = [
        None,
        "",
        "{}",
        '[{"value": 1}, {"va',
        '[{"value": 1}] []',
        '[{"value": 1}, 2]',
        "[{'value': 1}]",
    ]
    assert evaluate(evidence.parse_items, malformed) == [[]] * len(malformed)
    (items,) = evaluate(
        evidence.parse_items,
        ['[{"value": "12", "source": 3}, {"value": 12, "passed": "true"}]'],
    )
    assert [
        {name: value for name, value in item.items() if value is not None}
        for item in items
    ] == [
        {"position": 1, "text_value": "12"},
        {"position": 2, "number_value": 12},
    ]
