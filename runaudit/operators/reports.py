"""Assemble, list and publish reports, and validate them against their stored evidence."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions import evidence, messages
from runaudit.functions.clock import timestamp_literal, descending_time_key, utc_date
from runaudit.functions.columns import is_true, named, named_struct
from runaudit.functions.scoring import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    risk_score,
    severity_from_score,
    verdict_from_score,
)
from runaudit.functions.text import sha256_hex, deterministic_id
from runaudit.operators import quality
from runaudit.operators.ordered import with_row_number
from runaudit.operators.policies import Policy
from runaudit.operators.relational import with_pushdown_barrier, clamp_limit, top_n
from runaudit.operators.runs import SUCCESS

CREATION_ORDER = ("created_at", "source_run_id")
LONG_TEXT_COLUMNS = ("evidence_json", "suggested_diff", "policy_snapshot")
PAGE_SIZE = 50


def report_id(run_id_col: str, policy: Policy) -> Column:
    """Build a deterministic report id for a request, so a restarted analyzer can detect reports it already wrote."""
    return deterministic_id(
        run_id_col,
        F.unix_micros("requested_at"),
        F.coalesce(F.lit(policy.hash), F.lit("")),
    )


def assemble(
    assessed_runs: DataFrame,
    policy: Policy,
    now: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build a full report for each measured and reviewed run, including a snapshot of the applied policy."""
    return quality.with_score(assessed_runs, thresholds).select(
        *named(
            report_id=report_id("run_id", policy),
            source_run_id="run_id",
            summary=messages.summary("scenario", "report_locale"),
            evidence_json=quality.evidence_json(thresholds),
            policy_version=F.lit(policy.version),
            policy_hash=F.lit(policy.hash),
            policy_snapshot=F.lit(policy.text),
            model_endpoint="endpoint",
            created_at=timestamp_literal(now),
        ),
        "source_job_id",
        "scenario",
        "report_locale",
        "verdict",
        "severity",
        "score",
        "suggested_diff",
        "end_date",
    )


def get_latest(reports: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the latest reports, pruning the long text columns so they are never read."""
    return top_n(reports.drop(*LONG_TEXT_COLUMNS), CREATION_ORDER, limit)


def paginate(
    reports: DataFrame, page_size: int = PAGE_SIZE, **filters: Sequence[str]
) -> DataFrame:
    """Filter reports to the column values in ``filters`` and add ``position`` and ``page``, newest first."""
    for column, values in filters.items():
        reports = reports.filter(F.col(column).isin(*values))
    ranked = with_row_number(
        reports.drop(*LONG_TEXT_COLUMNS),
        [descending_time_key("created_at"), F.bitwise_not("source_run_id")],
    )
    return ranked.withColumn("page", F.ceil(F.col("position") / page_size))


def latest_policy_version() -> Column:
    """Return an aggregate expression for the policy version of the latest report."""
    return F.max_by("policy_version", F.struct(*CREATION_ORDER))


def compute_kpis(reports: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Compute summary counts, with one row for the ``latest`` reports and one for ``all``."""
    total = F.count("*")
    passed = F.count_if(F.col("verdict") == "PASS")
    aggregates = named(
        total=total,
        passed=passed,
        not_passed=total - passed,
        policy_version=latest_policy_version(),
    )
    recent = reports.orderBy(*map(F.desc, CREATION_ORDER)).limit(clamp_limit(limit))
    return recent.agg(F.lit("latest").alias("scope"), *aggregates).union(
        reports.agg(F.lit("all").alias("scope"), *aggregates)
    )


def compute_health_trend(reports: DataFrame) -> DataFrame:
    """Aggregate verdicts and scores per job and day, per job, per day and overall, in one pass."""
    levels = F.lit(["job_day", "job", "day", "all"])
    verdict = F.col("verdict")
    cube = reports.withColumn("report_date", utc_date("created_at")).cube(
        "source_job_id", "report_date"
    )
    return cube.agg(
        *named(
            level=F.get(levels, F.grouping_id().cast("int")),
            reports=F.count("*"),
            passed=F.count_if(verdict == "PASS"),
            warned=F.count_if(verdict == "WARN"),
            failed=F.count_if(verdict == "FAIL"),
            mean_score=F.avg("score"),
            max_score=F.max("score"),
        )
    )


def localize(reports: DataFrame) -> DataFrame:
    """Return one row per report and language. The machine-readable verdict, severity and score are not translated."""
    return reports.withColumn(
        "language", F.explode(F.lit(list(messages.LOCALES)))
    ).select(
        "source_run_id",
        "language",
        *named(
            is_original=F.col("language")
            == messages.resolve_report_locale("report_locale"),
            message_key=messages.message_key("scenario"),
            summary=messages.summary("scenario", "language"),
            recommendation=messages.recommendation("verdict"),
        ),
        "verdict",
        "severity",
        "score",
    )


def _with_evidence_items(reports: DataFrame) -> DataFrame:
    return reports.withColumn("items", evidence.parse_items("evidence_json"))


def explode_evidence(reports: DataFrame, hide_model_errors: bool = True) -> DataFrame:
    """Return one row per evidence item. Hidden items leave gaps in ``position``."""
    items = evidence.parse_items("evidence_json")
    return reports.select(
        "source_run_id",
        F.inline(evidence.filter_visible(items) if hide_model_errors else items),
    )


def build_details(reports: DataFrame) -> DataFrame:
    """Build the user-facing view of each report, with visible ``evidence``, sorted ``checks`` and a recommendation."""

    def to_check_struct(entry: Column) -> Column:
        return named_struct(
            metric=entry["metric"],
            value=entry["number_value"],
            threshold=entry["threshold"],
            passed=entry["passed"],
        )

    detail_columns = {
        "evidence": evidence.filter_visible("items"),
        "checks": F.sort_array(
            F.transform(F.filter("items", evidence.is_check), to_check_struct)
        ),
        "recommendation": messages.recommendation("verdict"),
    }
    return (
        _with_evidence_items(reports)
        .withColumns(detail_columns)
        .drop("evidence_json", "items")
    )


def with_metrics(reports: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add each report's stored ``metrics`` as an array sorted by metric key."""
    entry = F.struct("metric_key", "metric_value", "threshold_value", "passed")
    metrics_by_run = metrics.groupBy("source_run_id").agg(
        F.sort_array(F.collect_list(entry)).alias("metrics")
    )
    return reports.join(metrics_by_run, "source_run_id", "left").withColumn(
        "metrics", F.coalesce("metrics", F.array())
    )


def _score_from_items(is_failed: Callable[[Column], Column]) -> Column:
    """Compute the risk score from a report's ``items``, using ``is_failed`` to identify failed checks."""
    failed_checks = F.filter(
        "items", lambda entry: evidence.is_check(entry) & is_failed(entry)
    )
    has_breach = F.array_contains(failed_checks["source"], evidence.SOURCE_REVIEW)
    succeeded = F.exists(
        "items",
        lambda entry: (entry["metric"] == "result_state")
        & (entry["text_value"] == SUCCESS),
    )
    return risk_score(F.size(failed_checks), has_breach, succeeded)


def verify(
    reports: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check whether each report's hash, score and labels are consistent with its policy snapshot and evidence."""
    score = F.col("score")
    expected_score = F.when(
        F.size("items") > 0, _score_from_items(lambda entry: ~entry["passed"])
    )
    verdict_ok = F.col("verdict") == verdict_from_score(score, thresholds)
    severity_ok = F.col("severity") == severity_from_score(score, thresholds)
    return (
        _with_evidence_items(reports)
        .withColumn("expected_score", expected_score)
        .select(
            "source_run_id",
            is_true(sha256_hex("policy_snapshot") == F.col("policy_hash")).alias(
                "hash_ok"
            ),
            "expected_score",
            is_true(F.col("expected_score") == score).alias("score_ok"),
            is_true(verdict_ok & severity_ok).alias("labels_ok"),
        )
    )


def rescore(reports: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Recompute each report's score and verdict from its stored measurements using the given thresholds."""

    def is_failed(entry: Column) -> Column:
        metric = entry["metric"]
        value = entry["number_value"]
        return (
            F.when(
                metric == "completeness", ~is_true(value >= thresholds.min_completeness)
            )
            .when(
                metric == "freshness_days",
                ~is_true(value <= thresholds.max_freshness_days),
            )
            .otherwise(~entry["passed"])
        )

    parsed = with_pushdown_barrier(reports, items=evidence.parse_items("evidence_json"))
    reports_with_checks = parsed.filter(F.exists("items", evidence.is_check))
    return reports_with_checks.withColumn(
        "new_score", _score_from_items(is_failed)
    ).select(
        "source_run_id",
        F.col("score").alias("old_score"),
        "new_score",
        F.col("verdict").alias("old_verdict"),
        verdict_from_score(F.col("new_score"), thresholds).alias("new_verdict"),
    )
