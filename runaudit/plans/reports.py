"""Queries on stored reports: console list and detail views, integrity checks and follow-up questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.functions.columns import named
from runaudit.jobs import asking
from runaudit.operators import policies, questions, reports
from runaudit.operators.models import Model, RecordedModel
from runaudit.plans.common import scratch_store
from runaudit.session import new_scratch_path
from runaudit.sources.exports import ReportDocuments
from runaudit.sources.lake import LakeSource, open_lake


def latest_reports(
    spark: SparkSession, data: LakeSource, limit: int = reports.PAGE_SIZE
) -> DataFrame:
    """Return the latest reports for the console's list view."""
    return reports.get_latest(open_lake(spark, data).run_reports, limit)


def filter_reports(
    spark: SparkSession,
    data: LakeSource,
    verdicts: Sequence[str] = ("WARN", "FAIL"),
    severities: Sequence[str] = ("MEDIUM", "HIGH", "CRITICAL"),
    scenarios: Sequence[str] = ("normal", "semantic_bug", "unknown"),
) -> DataFrame:
    """Return all pages of matching reports. The defaults select serious issues in runs that appear normal."""
    matches = reports.paginate(
        open_lake(spark, data).run_reports,
        verdict=verdicts,
        severity=severities,
        scenario=scenarios,
    )
    return matches.select(
        "source_run_id",
        "position",
        "page",
        "source_job_id",
        "scenario",
        "verdict",
        "severity",
        "score",
        "created_at",
    )


def report_kpis(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute the console's KPI counts for the latest reports and for all reports."""
    return reports.compute_kpis(open_lake(spark, data).run_reports)


def job_health_trend(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Aggregate verdicts and scores by job and day, with per-job and per-day subtotals and a grand total."""
    return reports.compute_health_trend(open_lake(spark, data).run_reports).select(
        "level",
        "source_job_id",
        "report_date",
        "reports",
        "passed",
        "warned",
        "failed",
        "mean_score",
        "max_score",
    )


def visible_evidence(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Explode the evidence of all reports into rows, excluding model error entries."""
    return reports.explode_evidence(open_lake(spark, data).run_reports)


def localize_reports(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return each report's summary and recommended action in Korean and English."""
    return reports.localize(open_lake(spark, data).run_reports)


def export_report_details(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Publish one JSON document per report, then read the documents back and summarize them."""
    documents = ReportDocuments(spark, new_scratch_path(spark, "documents"))
    documents.publish(open_lake(spark, data).run_reports)
    failed_checks = F.filter("checks", lambda check: ~check["passed"])
    return documents.read().select(
        "source_run_id",
        "source_job_id",
        "verdict",
        "severity",
        "score",
        "suggested_diff",
        *named(
            evidence_count=F.size("evidence"),
            checks=F.array_join("checks.metric", ","),
            failed_checks=F.array_join(failed_checks["metric"], ","),
        ),
        "recommendation",
    )


def verify_stored_reports(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Check whether each stored report can be reproduced from its own evidence and policy text."""
    return reports.verify(open_lake(spark, data).run_reports)


def policy_drift(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find reports scored under a policy that differs from the current one, and list the differences."""
    lake = open_lake(spark, data)
    return policies.detect_drift(lake.run_reports, policies.load(lake.workspace_files))


def rescore_reports(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Rescore the stored reports under the current policy without modifying the originals."""
    lake = open_lake(spark, data)
    return reports.rescore(
        lake.run_reports, policies.load(lake.workspace_files).thresholds
    )


def build_question_prompts(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Build a prompt for each valid follow-up question from its report and the truncated conversation history."""
    lake = open_lake(spark, data)
    return questions.build_prompts(
        questions.extract_questions(lake.console_requests), lake.run_reports
    )


def answer_questions(
    spark: SparkSession, data: LakeSource, model: Model | None = None
) -> DataFrame:
    """Return each follow-up question's answer or failure reason. The default model replays recorded calls."""
    lake = open_lake(spark, data)
    return asking.answer_questions(
        scratch_store(lake), model or RecordedModel(lake.model_calls)
    )
