"""Helpers for nullable boolean, struct and array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from runaudit.functions.text import as_column


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def named(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def named_struct(**fields: Column | str) -> Column:
    """Build a struct using the keywords as field names."""
    return F.struct(*named(**fields))


def first_matching_case(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    (name, condition), *remaining = conditions.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr


def compact_array(items: Column | str) -> Column:
    """Remove null elements from an array, treating a null array as empty."""
    return F.coalesce(F.array_compact(items), F.array())


def last_items(items: Column, count: int) -> Column:
    """Return up to the last ``count`` elements. A negative ``slice`` start would return none for a shorter array."""
    return F.slice(items, F.greatest(F.size(items) - count, F.lit(0)) + 1, count)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)
