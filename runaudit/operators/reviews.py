"""Build prompts for the model's review of a run's code, parse its replies and summarize usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions import replies
from runaudit.functions.clock import utc_date
from runaudit.functions.columns import first_matching_case, is_true, named, named_struct
from runaudit.functions.documents import preserve_json_null
from runaudit.functions.replies import DIFF_TAG, FINDING_TAG, VERDICT_TAG
from runaudit.functions.scoring import DEFAULT_THRESHOLDS, Thresholds
from runaudit.functions.text import truncate
from runaudit.operators import quality
from runaudit.operators.ordered import exact_percentiles, with_row_number
from runaudit.operators.policies import Policy
from runaudit.operators.relational import lookup_join, top_per_key, with_membership_flag
from runaudit.operators.runs import RUN_ORDER
from runaudit.operators.snapshots import explode_distinct_paths, is_readable
from runaudit.session import materialize

MAX_REVIEW_TOKENS = 1_600
MAX_ERROR_CHARS = 2_000

REVIEW_TASK = (
    "Audit the code in task_sources against each business rule in semantic_instructions, and write in "
    f"output_language. Begin with <{VERDICT_TAG}>V</{VERDICT_TAG}>, where V is FAIL if the code shown "
    "plainly breaks a rule, UNKNOWN if there is too little code to tell, and PASS otherwise. Then give "
    f"your reason in a sentence or two as <{FINDING_TAG}>reason</{FINDING_TAG}>. End with "
    f"<{DIFF_TAG}>patch</{DIFF_TAG}>, leaving the patch empty unless you are sure of the fault. A patch is "
    "a unified diff of one file, named by its path as given, with three unchanged lines around the edit. "
    "Remove only lines that you were shown, and put no code fence around it."
)


def _source_prompt_fields(policy: Policy) -> dict[str, Column]:
    rules = policy.instructions
    return {
        "semantic_instructions": F.lit(
            list(rules) if isinstance(rules, tuple) else rules
        ).cast("array<string>"),
        "task_sources": F.col("task_sources"),
        "instruction": F.lit(REVIEW_TASK),
    }


def build_source_prompt(policy: Policy) -> Column:
    """Build a JSON prompt with only the business rules and a run's ``task_sources`` as context."""
    return F.to_json(named_struct(**_source_prompt_fields(policy)))


def build_review_prompt(
    policy: Policy, language: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Build a JSON prompt with the rules and a run's code and measurements, excluding its data rows."""
    run_context = {
        "output_language": language,
        "scenario": preserve_json_null(F.col("scenario")),
        "result_state": "result_state",
        "policy_hash": preserve_json_null(F.lit(policy.hash)),
        "evidence": quality.build_measured_evidence(thresholds),
    }
    return F.to_json(named_struct(**run_context, **_source_prompt_fields(policy)))


def call_status() -> Column:
    """Return FAILED if the call has an error, otherwise SUCCESS, even if the reply is empty."""
    return F.when(F.isnotnull("error"), "FAILED").otherwise("SUCCESS")


def with_sections(calls: DataFrame) -> DataFrame:
    """Add each call's ``verdict``, ``finding``, ``diff`` and ``call_error``, ignoring replies from failed calls."""
    reply = F.when(F.isnull("error"), F.col("reply"))
    return calls.withColumns(
        {
            "verdict": replies.verdict(reply),
            "finding": replies.extract_finding(reply),
            "diff": replies.suggested_diff(reply),
            "call_error": truncate("error", MAX_ERROR_CHARS),
        }
    )


def get_review_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that reviewed a run, with their parsed reply sections."""
    return with_sections(calls.filter(F.isnotnull("source_run_id")))


def get_latest_calls(calls: DataFrame, key: str) -> DataFrame:
    """Return the latest call for each run or question, even if it failed."""
    return top_per_key(
        calls.filter(F.isnotnull(key)), [key], [F.desc("invoked_at"), F.desc("call_id")]
    )


def is_breach(verdict_col: str) -> Column:
    """Return whether the verdict is FAIL for a successful run that has source code to review."""
    return (
        F.col("succeeded")
        & F.col("has_sources")
        & is_true(F.col(verdict_col) == "FAIL")
    )


def with_latest_review(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``model_verdict``, ``finding``, ``call_error`` and ``semantic_failed`` based on each run's latest call."""
    reviews = get_latest_calls(with_sections(calls), "source_run_id").select(
        *named(run_id="source_run_id", model_verdict="verdict"), "finding", "call_error"
    )
    return runs.join(reviews, "run_id", "left").withColumn(
        "semantic_failed", is_breach("model_verdict")
    )


def with_unreviewed_reason(reviewed_runs: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``reason`` each run's code was not evaluated in its latest review, or null if it was."""
    readable_paths = files.filter(is_readable()).select("source_path")
    run_sources = lookup_join(
        reviewed_runs.select("run_id", explode_distinct_paths()),
        readable_paths,
        "source_path",
        "left_semi",
    )
    reason = first_matching_case(
        no_sources=~F.col("has_sources"),
        unreadable_sources=~F.col("was_shown"),
        no_call=F.isnull("model_verdict"),
        call_failed=F.isnotnull("call_error"),
        no_verdict=~F.col("model_verdict").isin("PASS", "FAIL"),
    )
    return with_membership_flag(
        reviewed_runs, run_sources.select("run_id").distinct(), "run_id", "was_shown"
    ).withColumn("reason", reason)


def compute_agreement(formulas: DataFrame, calls: DataFrame) -> DataFrame:
    """Evaluate the latest verdicts per endpoint, using each run's ``net`` or ``gross`` formula as ground truth."""
    verdicts = get_latest_calls(with_sections(calls), "source_run_id").filter(
        F.col("verdict").isin("PASS", "FAIL")
    )
    compared = formulas.filter(F.col("formula") != "other").join(
        verdicts, "source_run_id"
    )
    is_faulty = F.col("formula") == "gross"
    is_flagged = F.col("verdict") == "FAIL"
    true_positives = F.count_if(is_faulty & is_flagged)
    return compared.groupBy("endpoint").agg(
        *named(
            runs=F.count("*"),
            caught=true_positives,
            missed=F.count_if(is_faulty & ~is_flagged),
            false_alarms=F.count_if(is_flagged & ~is_faulty),
            precision=F.try_divide(true_positives, F.count_if(is_flagged)),
            recall=F.try_divide(true_positives, F.count_if(is_faulty)),
        )
    )


def rank_sources_by_breaches(reviewed_runs: DataFrame) -> DataFrame:
    """Rank source files by the number of reviewed runs that use them and violate the business rules."""
    is_flagged = F.col("semantic_failed")
    run_sources = reviewed_runs.select(
        "job_id", *RUN_ORDER, "semantic_failed", "finding", explode_distinct_paths()
    )
    file_stats = run_sources.groupBy("source_path").agg(
        *named(
            runs=F.count("*"),
            flagged_runs=F.count_if(is_flagged),
            flagged_jobs=F.count_distinct(F.when(is_flagged, F.col("job_id"))),
            last=F.max(F.when(is_flagged, F.struct(*RUN_ORDER, "finding"))),
        )
    )
    flagged_files = materialize(file_stats.filter(F.col("flagged_runs") > 0))
    ranked = with_row_number(flagged_files, [-F.col("flagged_runs"), "source_path"])
    latest_breach_columns = named(
        last_run_id="last.run_id", last_finding="last.finding"
    )
    return ranked.select(
        "source_path",
        "position",
        "runs",
        "flagged_runs",
        "flagged_jobs",
        *latest_breach_columns,
    )


def summarize_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls, tokens and exact latency percentiles by UTC day, endpoint, purpose and status."""
    group_keys = {
        "call_date": utc_date("invoked_at"),
        "endpoint": F.col("endpoint"),
        "purpose": F.when(F.isnotnull("source_run_id"), "review").otherwise("question"),
        "status": call_status(),
    }
    keyed_calls = calls.withColumns(group_keys)
    totals = keyed_calls.groupBy(*group_keys).agg(
        *named(
            calls=F.count("*"),
            input_tokens=F.zeroifnull(F.sum("input_tokens")),
            output_tokens=F.zeroifnull(F.sum("output_tokens")),
            unmetered_calls=F.count_if(
                F.isnull("input_tokens") | F.isnull("output_tokens")
            ),
        )
    )
    latencies = exact_percentiles(
        keyed_calls,
        list(group_keys),
        "latency_ms",
        median_latency_ms=0.5,
        p95_latency_ms=0.95,
    )
    return totals.join(latencies, list(group_keys), "left")
