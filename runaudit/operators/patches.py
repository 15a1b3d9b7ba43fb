"""Validate model-suggested patches against the actual source code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import first_matching_case, named, named_struct
from runaudit.functions.text import split_lines, trimmed, drop_prefix
from runaudit.operators.relational import (
    with_pushdown_barrier,
    lookup_join,
    force_shuffle_join,
    top_per_key,
)
from runaudit.operators.reviews import is_breach

# Context lines required to accept a patch, and the limit on removed lines logged for a rejected one.
MIN_CONTEXT_LINES = 3
MAX_LOGGED_LINES = 10

REJECTION_REASON = "the patch could not be found in the captured code"


def _extract_diff_lines(patch_lines: Column, prefix_pattern: str) -> Column:
    """Return the lines whose start matches ``prefix_pattern``, with the first character removed."""
    return F.transform(
        F.filter(patch_lines, lambda line: line.rlike(rf"\A{prefix_pattern}")),
        lambda line: drop_prefix(line),
    )


def _with_patch_parts(calls: DataFrame) -> DataFrame:
    """Parse each call's patch into its components and add a ``well_formed`` flag."""
    diff = F.col("diff")
    patch_lines = F.col("patch_lines")
    parts = {
        "header": F.array_join(F.slice(patch_lines, 1, 2), "\n"),
        "removed": _extract_diff_lines(patch_lines, "-(?!--)"),
        "context_lines": F.size(
            F.filter(patch_lines, lambda line: line.startswith(" "))
        ),
        "has_hunk": diff.contains("\n@@"),
    }
    well_formed = (
        diff.startswith("--- ")
        & diff.contains("\n+++ ")
        & F.col("has_hunk")
        & (F.col("context_lines") >= MIN_CONTEXT_LINES)
        & (F.size("removed") > 0)
    )
    parsed = (
        calls.withColumn("patch_lines", split_lines(diff))
        .withColumns(parts)
        .drop("patch_lines")
    )
    return parsed.withColumn("well_formed", well_formed)


def verify_patches(
    calls: DataFrame, runs: DataFrame, source_texts: DataFrame
) -> DataFrame:
    """Verify the patch of each parsed call that belongs to one of ``runs`` and add an ``accepted`` flag.

    A patch must be in unified diff format, reference one of the run's source files, and remove only text
    found in that file. This guards against hallucinated code; it does not prove that the patch applies.
    ``source_texts`` holds each file's ``source_text`` as it was captured.
    """
    run_details = runs.select(
        F.col("run_id").alias("source_run_id"),
        "end_date",
        "sources",
        "has_sources",
        "succeeded",
    )
    patches = lookup_join(
        _with_patch_parts(calls.drop("reply")), run_details, "source_run_id", "inner"
    )
    header = F.col("header")
    source_text = F.col("source_text")

    def is_in_header(path: Column) -> Column:
        return header.contains(F.substring_index(F.rtrim(path, F.lit("/")), "/", -1))

    patches = patches.withColumn(
        "named_paths", F.filter("sources.source_path", is_in_header)
    ).drop("sources")
    patches = with_pushdown_barrier(
        patches, worth_trying=F.col("well_formed") & (F.size("named_paths") > 0)
    )

    # One candidate row per referenced file. Most calls reference none and skip the join to the source files.
    candidates = patches.filter("worth_trying").withColumn(
        "source_path", F.explode(F.array_distinct("named_paths"))
    )
    is_accepted = source_text.isNotNull() & F.forall(
        "removed", lambda line: source_text.contains(line)
    )
    checked = lookup_join(candidates, force_shuffle_join(source_texts), "source_path")
    checked = checked.withColumn("accepted", is_accepted).drop(
        "source_path", "source_text"
    )
    skipped = patches.filter(~F.col("worth_trying")).withColumn(
        "accepted", F.lit(False)
    )
    return (
        top_per_key(checked, ["source_run_id", "call_id"], [F.desc("accepted")])
        .unionByName(skipped)
        .withColumns(
            {
                "removed_lines": F.size("removed"),
                "matching_sources": F.size("named_paths"),
                "suggested_diff": F.when(F.col("accepted"), F.col("diff")).otherwise(
                    ""
                ),
            }
        )
    )


def build_invocation_log(verified_calls: DataFrame) -> DataFrame:
    """Build a log row per verified call: FAILED, REJECTED (a breach without an accepted patch) or SUCCESS.

    For rejected calls, ``error`` holds a JSON summary of the patch.
    """
    has_breach = is_breach("verdict")
    is_rejected = has_breach & ~F.col("accepted")
    rejection_details = named_struct(
        reason=F.lit(REJECTION_REASON),
        header="header",
        removed_lines=F.slice("removed", 1, MAX_LOGGED_LINES),
        context_line_count="context_lines",
        matching_source_count="matching_sources",
        has_hunk="has_hunk",
    )
    outcome_columns = named(
        status=first_matching_case(
            FAILED=F.isnotnull("call_error"), REJECTED=is_rejected
        ).otherwise("SUCCESS"),
        semantic_failed=has_breach,
        error=F.coalesce(
            "call_error", F.when(is_rejected, F.to_json(rejection_details))
        ),
    )
    call_columns = [
        "endpoint",
        "latency_ms",
        "input_tokens",
        "output_tokens",
        "invoked_at",
    ]
    return verified_calls.select(
        "call_id", "source_run_id", "end_date", *call_columns, *outcome_columns
    )


def _parse_hunks(calls: DataFrame) -> DataFrame:
    """Extract each patch's file path, number of ``hunks``, and LF-terminated ``old`` and ``new`` lines."""
    patches = calls.filter(F.col("diff").startswith("--- ")).select(
        "call_id", split_lines("diff").alias("patch_lines")
    )
    patch_lines = F.col("patch_lines")
    hunk_header_flags = F.transform(patch_lines, lambda line: line.startswith("@@"))
    body = F.slice(
        patch_lines,
        F.array_position(hunk_header_flags, True).cast("int") + 1,
        F.size(patch_lines),
    )

    def extract_block(prefix_pattern: str) -> Column:
        return F.array_join(
            F.array_append(_extract_diff_lines(body, prefix_pattern), ""), "\n"
        )

    path = trimmed(drop_prefix(patch_lines[0], len("--- ")))
    hunk_count = F.size(F.array_remove(hunk_header_flags, False))
    return patches.select(
        "call_id",
        *named(
            source_path=path,
            hunks=hunk_count,
            old=extract_block("[ -]"),
            new=extract_block("[ +]"),
        ),
    )


def apply(calls: DataFrame, source_texts: DataFrame) -> DataFrame:
    """Apply each single-hunk patch to the current file if its old lines occur exactly once, at any position."""
    # Surround every line with LFs so that a substring search can only match whole lines.
    newline = F.lit("\n")
    padded_text = F.concat(
        newline, F.array_join(split_lines("source_text"), "\n"), newline
    )
    text = F.col("text")
    search_text = F.concat(newline, "old")
    found_at = F.col("found_at")
    patches = lookup_join(
        _parse_hunks(calls), force_shuffle_join(source_texts), "source_path"
    ).withColumn("text", padded_text)
    outcome = first_matching_case(
        unsupported=(F.col("hunks") != 1) | (F.col("old") == ""),
        no_file=text.isNull(),
        conflict=found_at == 0,
        ambiguous=F.position(search_text, text, found_at + 1) > 0,
    ).otherwise("applied")
    attempts = patches.withColumn("found_at", F.position(search_text, text)).withColumn(
        "outcome", outcome
    )

    is_applied = F.col("outcome") == "applied"
    patched_text = F.overlay(text, "new", found_at + 1, F.length("old"))
    result_columns = named(
        first_line=F.when(is_applied, F.regexp_count(F.left(text, found_at), newline)),
        patched_text=F.when(
            is_applied, F.substr(patched_text, F.lit(2), F.length(patched_text) - 2)
        ),
    )
    return attempts.select("call_id", "source_path", "outcome", *result_columns)
