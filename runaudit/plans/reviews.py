"""Queries for source code review: snapshotting sources, invoking the model and validating its responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.functions.columns import named
from runaudit.functions.messages import DEFAULT_LOCALE
from runaudit.functions.text import truncate
from runaudit.jobs.analyzer import store_snapshots
from runaudit.jobs.asking import review_sources
from runaudit.operators import patches, policies, quality, revenue, reviews, snapshots
from runaudit.operators.models import LiveModel, Model
from runaudit.operators.runs import successful_runs, with_sources
from runaudit.plans.common import AS_OF, scratch_store, load_runs_with_sources
from runaudit.session import materialize
from runaudit.sources.endpoints import keyword_model
from runaudit.sources.lake import LakeSource, open_lake
from runaudit.sources.tables import INVOCATION_LOG

# Character limits for source text and patches in these queries. The service itself truncates neither.
SOURCE_CHARS, DIFF_CHARS = 50_000, 20_000


def snapshot_sources(
    spark: SparkSession,
    data: LakeSource,
    now: datetime = AS_OF,
    source_chars: int | None = SOURCE_CHARS,
) -> DataFrame:
    """Return the source snapshot for each task of each finished run, or the reason it is missing."""
    lake = open_lake(spark, data)
    snapshots_df = store_snapshots(
        scratch_store(lake),
        load_runs_with_sources(lake),
        lake.workspace_files,
        now,
        source_chars,
    )
    return snapshots_df.drop("captured_at")


def sources_edited_after_run(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find sources modified after their run started, whose snapshot may differ from the code that ran."""
    lake = open_lake(spark, data)
    return snapshots.find_edited_after_start(
        load_runs_with_sources(lake), lake.workspace_files, lake.model_calls
    )


def build_review_prompts(
    spark: SparkSession, data: LakeSource, source_chars: int | None = SOURCE_CHARS
) -> DataFrame:
    """Build the review prompt for each finished run, with columns describing its inputs."""
    lake = open_lake(spark, data)
    policy = policies.load(lake.workspace_files)
    runs_df = load_runs_with_sources(lake)
    measured_df = quality.with_measurements(
        runs_df, lake.customer_events, lake.customer_ltv, rescan=True
    )
    locales_df = lake.analysis_requests.select(
        F.col("source_run_id").alias("run_id"), "report_locale"
    )
    localized_df = measured_df.join(locales_df, "run_id", "left")
    # Materialize because the runs are read twice: to get distinct source lists and to attach the source text.
    run_columns = [
        "run_id",
        "scenario",
        "result_state",
        "succeeded",
        "duration_ms",
        "sources",
        "report_locale",
    ]
    materialized_df = materialize(
        localized_df.select(*run_columns, *quality.MEASUREMENTS)
    )
    prompt_inputs_df = snapshots.with_task_sources(
        materialized_df, lake.workspace_files, max_chars=source_chars
    )
    language = F.coalesce("report_locale", F.lit(DEFAULT_LOCALE))
    return prompt_inputs_df.select(
        *named(
            source_run_id="run_id",
            output_language=language,
            scenario="scenario",
            result_state="result_state",
            policy_hash=F.lit(policy.hash).cast("string"),
            instruction_count=F.lit(len(policy.instructions)),
            source_paths=F.array_join("task_sources.path", "\n"),
            source_chars="source_chars",
            prompt=reviews.build_review_prompt(policy, language),
        )
    )


def invoke_review_model(
    spark: SparkSession,
    data: LakeSource,
    model: Model | None = None,
    source_chars: int | None = SOURCE_CHARS,
) -> DataFrame:
    """Call the model once per finished run, capturing errors as rows. The default model works offline."""
    lake = open_lake(spark, data)
    model = model or LiveModel(keyword_model(), "keyword")
    policy = policies.load(lake.workspace_files)
    replies_df = review_sources(
        scratch_store(lake), load_runs_with_sources(lake), policy, model, source_chars
    )
    return replies_df.select(
        "source_run_id", reviews.call_status().alias("status"), "reply", "error"
    )


def extract_reviews(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Extract the verdict, finding and suggested patch from each recorded review."""
    parsed_df = reviews.get_review_calls(open_lake(spark, data).model_calls)
    return parsed_df.select("call_id", "source_run_id", "verdict", "finding", "diff")


def verify_diffs(
    spark: SparkSession,
    data: LakeSource,
    source_chars: int | None = SOURCE_CHARS,
    diff_chars: int | None = DIFF_CHARS,
) -> DataFrame:
    """Check that each suggested patch targets one of its run's sources and removes text that exists there."""
    lake = open_lake(spark, data)
    suggestions_df = reviews.get_review_calls(lake.model_calls).filter(
        F.col("diff") != ""
    )
    verified_df = patches.verify_patches(
        suggestions_df,
        load_runs_with_sources(lake),
        snapshots.decode_files(lake.workspace_files, source_chars),
    )
    return verified_df.withColumn(
        "suggested_diff", truncate("suggested_diff", diff_chars)
    ).select(
        "call_id",
        "source_run_id",
        "removed_lines",
        "context_lines",
        "matching_sources",
        "accepted",
        "suggested_diff",
    )


def log_invocations(
    spark: SparkSession, data: LakeSource, source_chars: int | None = SOURCE_CHARS
) -> DataFrame:
    """Log each review call as successful, failed or rejected for an invalid patch, and return the entries."""
    lake = open_lake(spark, data)
    calls_df = reviews.get_review_calls(lake.model_calls)
    sources_df = snapshots.decode_files(lake.workspace_files, source_chars)
    entries_df = patches.build_invocation_log(
        patches.verify_patches(calls_df, load_runs_with_sources(lake), sources_df)
    )
    logged_df = scratch_store(lake).append(INVOCATION_LOG, entries_df)
    call_error = F.when(F.col("status") == "FAILED", F.col("error")).alias("call_error")
    return logged_df.select(
        "call_id",
        "source_run_id",
        "endpoint",
        "latency_ms",
        "semantic_failed",
        "status",
        call_error,
    )


def apply_suggested_diffs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Try each suggested patch on the current source and return the outcome and patched text."""
    lake = open_lake(spark, data)
    return patches.apply(
        reviews.with_sections(lake.model_calls),
        snapshots.decode_files(lake.workspace_files),
    )


def fix_backlog(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Rank source files by the number of successful runs found to violate the business rules."""
    lake = open_lake(spark, data)
    runs_df = with_sources(successful_runs(lake.job_runs), lake.job_catalog)
    return reviews.rank_sources_by_breaches(
        reviews.with_latest_review(runs_df, lake.model_calls)
    )


def review_agreement(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Measure how well each endpoint's verdicts agree with the sign loss detected in the run data."""
    lake = open_lake(spark, data)
    return reviews.compute_agreement(
        revenue.detect_sign_loss(lake.customer_events, lake.customer_ltv),
        lake.model_calls,
    )


def model_usage(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Aggregate model calls, tokens and latency by day, endpoint, purpose and status."""
    return reviews.summarize_usage(open_lake(spark, data).model_calls)
