"""Compute risk scores from failures and map them to verdicts and severities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from runaudit.functions.columns import first_matching_case

# Risk score weights. A business rule breach also counts as a failed check, so the first two both apply to it.
POINTS_PER_FAILED_CHECK = 15.0
POINTS_FOR_BREACH = 35.0
POINTS_FOR_FAILED_RUN = 25.0
MAX_SCORE = 100.0


@dataclass(frozen=True)
class Thresholds:
    """Quality check thresholds and the minimum score for each severity.

    Pass a column instead of a number to evaluate each row against its own policy, or None to disable a check.
    """

    min_completeness: float | Column | None = 0.99
    max_freshness_days: float | Column | None = 1.0
    critical: float | Column = 80.0
    high: float | Column = 60.0
    medium: float | Column = 30.0


DEFAULT_THRESHOLDS = Thresholds()


def risk_score(failed_checks: Column, breached: Column, succeeded: Column) -> Column:
    """Compute a risk score from 0 to 100. ``failed_checks`` includes the breach, if there is one."""
    points = (
        failed_checks * POINTS_PER_FAILED_CHECK
        + F.when(breached, POINTS_FOR_BREACH).otherwise(0.0)
        + F.when(succeeded, 0.0).otherwise(POINTS_FOR_FAILED_RUN)
    )
    return F.least(points, F.lit(MAX_SCORE))


def verdict_from_score(
    score: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return FAIL at or above medium severity, WARN for any other positive score, otherwise PASS."""
    return first_matching_case(
        FAIL=score >= thresholds.medium, WARN=score > 0
    ).otherwise("PASS")


def severity_from_score(
    score: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return the highest severity whose threshold the score meets, from NONE to CRITICAL."""
    return first_matching_case(
        CRITICAL=score >= thresholds.critical,
        HIGH=score >= thresholds.high,
        MEDIUM=score >= thresholds.medium,
        LOW=score > 0,
    ).otherwise("NONE")
