"""Follow-up questions about a report, answered using only that report's evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import (
    first_matching_case,
    last_items,
    named,
    compact_array,
)
from runaudit.functions.text import truncate, null_if_empty, trimmed
from runaudit.operators.relational import lookup_join
from runaudit.operators.reports import build_details

# Conversation limits, and the roles whose turns may be sent to the model.
MAX_MESSAGE_CHARS = 2_000
MAX_HISTORY_TURNS = 6
MAX_ANSWER_TOKENS = 700
MAX_ERROR_CHARS = 300
ROLES = ("user", "assistant")

# Returned to the console: the scope of an answer, and the error message for an empty response.
ANSWER_SCOPE = "run_evidence_only"
EMPTY_ANSWER = "Model returned an empty response"

REPORT_FIELDS = (
    "source_run_id",
    "source_job_id",
    "scenario",
    "verdict",
    "severity",
    "score",
    "summary",
    "policy_version",
    "policy_hash",
    "policy_snapshot",
    "suggested_diff",
    "checks",
    "evidence",
)
PROMPT = (
    "You help an engineer understand the audit report of one job run. Reply in %s, briefly and with a next "
    "step where there is one. The report below is all you know: say what it shows, mark guesses as "
    "guesses, and say so when it does not hold the answer.\n\n"
    "Report:\n%s\n\nEarlier turns:\n%s\n\nQuestion:\n%s"
)


def recent_turns(history: Column | str) -> Column:
    """Format the latest turns as ``role: content``. Roles outside ``ROLES`` count toward the limit but are dropped."""

    def format_turn(turn: Column) -> Column:
        return F.concat(
            turn["role"],
            F.lit(": "),
            truncate(F.coalesce(turn["content"], F.lit("")), MAX_MESSAGE_CHARS),
        )

    recent_history = last_items(compact_array(history), MAX_HISTORY_TURNS)
    return F.transform(
        F.filter(recent_history, lambda turn: turn["role"].isin(*ROLES)), format_turn
    )


def extract_questions(console_requests: DataFrame) -> DataFrame:
    """Extract questions, deduplicated by ``request_id``, with a ``refusal`` reason if the message is empty or too long."""
    question = trimmed("message")
    length = F.zeroifnull(F.length(question))
    questions = console_requests.filter(F.col("kind") == "question").select(
        "request_id",
        "source_run_id",
        "received_at",
        *named(
            language=F.when(F.col("locale") != "ko", "English").otherwise("Korean"),
            question=question,
            turns=recent_turns("history"),
            refusal=first_matching_case(
                EMPTY=length == 0, TOO_LONG=length > MAX_MESSAGE_CHARS
            ),
        ),
    )
    return questions.dropDuplicates(["request_id"])


def build_prompts(questions: DataFrame, reports: DataFrame) -> DataFrame:
    """Build a prompt for each valid question whose run has a report."""
    # Force a sort-merge join: Spark decides to broadcast by on-disk size, but reports are many times larger in memory.
    with_reports = build_details(
        lookup_join(
            questions.filter(F.isnull("refusal")),
            reports.hint("merge"),
            "source_run_id",
            "inner",
        )
    )
    history = F.array_join("turns", "\n")
    return with_reports.select(
        "request_id",
        "source_run_id",
        "language",
        "question",
        *named(
            history_turns=F.size("turns"),
            history_text=history,
            evidence_count=F.size("evidence"),
            prompt=F.format_string(
                PROMPT,
                "language",
                F.to_json(F.struct(*REPORT_FIELDS)),
                history,
                "question",
            ),
        ),
    )


def resolve_outcomes(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Resolve each question's status, answer and error. ``replies`` has one row per question sent to the model."""
    answer = F.when(F.isnull("error"), null_if_empty("reply"))
    error_message = F.coalesce(truncate("error", MAX_ERROR_CHARS), F.lit(EMPTY_ANSWER))
    responses = replies.select(
        "request_id",
        *named(answer=answer, error=F.when(answer.isNull(), error_message)),
    )
    status = first_matching_case(
        ANSWERED=F.isnotnull("answer"), FAILED=F.isnotnull("error")
    ).otherwise("NO_REPORT")
    return questions.join(responses, "request_id", "left").select(
        "request_id",
        "source_run_id",
        F.coalesce("refusal", status).alias("status"),
        "language",
        "answer",
        F.when(F.isnotnull("answer"), ANSWER_SCOPE).alias("scope"),
        "error",
    )
