"""Numeric expressions: monetary sums and robust statistics over small arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runaudit.functions.columns import bind_once, named_struct
from runaudit.functions.text import as_column


def is_finite(number: Column | str) -> Column:
    """Return whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), as_column(number))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts across rows, rounding the total to cents half away from zero.

    Amounts are summed as cents. Integer addition is exact in a double up to 2**53, so the total does
    not depend on row order, and unlike a decimal sum it can neither overflow nor mask a NaN.
    """
    cents = F.rint(as_column(amount) * 1e6) / 1e4
    return F.round(F.sum(cents)) / 100


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty. For an even length, average the middle two values."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower = F.get(sorted_values, F.shiftright(size - 1, 1))
        upper = F.get(sorted_values, F.shiftright(size, 1))
        return (lower.cast("double") + upper) / 2

    return bind_once(F.sort_array(values), median_of_sorted)


def median_and_mad(values: Column) -> Column:
    """Return a struct of an array's ``median`` and median absolute deviation (``mad``)."""

    def build_stats(median: Column) -> Column:
        return named_struct(
            median=median,
            mad=array_median(F.transform(values, lambda value: F.abs(value - median))),
        )

    return bind_once(array_median(values), build_stats)
