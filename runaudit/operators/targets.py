"""Audit target definitions: the table to audit and the roles of its columns."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from runaudit.functions.clock import utc_date
from runaudit.functions.scoring import DEFAULT_THRESHOLDS, Thresholds


@dataclass(frozen=True)
class Target:
    """An output table (catalog name or path) and its ``key``, ``measure``, ``date`` and ``run`` columns.

    Completeness is measured against the ``input_key`` of ``input_table``, which must have the same run column.
    Freshness is measured against ``audit_day``, defaulting to the run's end date. These checks are skipped when
    ``input_table`` or ``date``, respectively, is unset. Without a run column, the table is audited as one output.
    """

    table: str
    key: tuple[str, ...]
    measure: str
    date: str | None = None
    run: str | None = None
    input_table: str | None = None
    input_key: tuple[str, ...] = ()
    audit_day: datetime.date | None = None
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    def applicable(self, thresholds: Thresholds) -> Thresholds:
        """Return ``thresholds`` with the checks that do not apply to this target disabled."""
        return replace(
            thresholds,
            min_completeness=thresholds.min_completeness if self.input_table else None,
            max_freshness_days=thresholds.max_freshness_days if self.date else None,
        )

    def by_run(self) -> list[Column]:
        """Return the grouping columns: the run column as ``source_run_id``, or an empty list if there is none."""
        return (
            [F.col(self.run).cast("bigint").alias("source_run_id")] if self.run else []
        )

    def day_in(self, df: DataFrame) -> Column:
        """Return each row's UTC date, or null if the target has no date column."""
        if self.date is None:
            return F.lit(None).cast("date")
        is_timestamp = isinstance(
            df.select(self.date).schema[0].dataType, TimestampType
        )
        return (
            utc_date(self.date) if is_timestamp else F.col(self.date).try_cast("date")
        )


LIFETIME_VALUES = Target(
    "customer_ltv",
    ("customer_id",),
    "ltv",
    "as_of_date",
    "source_run_id",
    "customer_events",
    ("customer_id",),
)


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any key column is null, in which case the whole key is treated as null."""
    return reduce(operator.or_, map(F.isnull, columns))
