"""Snapshot each run's source code from the workspace export. Text is truncated only if ``max_chars`` is set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import millis_between
from runaudit.functions.columns import is_true, named, named_struct
from runaudit.functions.text import base64_text, truncate, sha256_hex, is_base64
from runaudit.operators.relational import lookup_join, force_shuffle_join

# Maximum length of the reason in a capture error message.
MAX_REASON_CHARS = 300


def is_readable() -> Column:
    """Return whether a file was exported without an error and has valid base64 content."""
    return F.isnull("error") & is_true(is_base64("content_base64"))


def decode_files(files: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Decode the content of every readable file into ``source_text``."""
    text = truncate(base64_text("content_base64"), max_chars)
    return files.filter(is_readable()).select("source_path", text.alias("source_text"))


def explode_distinct_paths(sources_column: str = "sources") -> Column:
    """Explode an array of sources into one row per distinct ``source_path``."""
    return F.explode(F.array_distinct(F.col(sources_column)["source_path"])).alias(
        "source_path"
    )


def _join_source_texts(
    df: DataFrame, keys: list[str], files: DataFrame, max_chars: int | None
) -> DataFrame:
    """Explode ``sources`` and join each entry to its file's text, or to an error message if it is unreadable.

    Files are decoded before the join, so a file shared by many runs is decoded only once.
    """
    decoded_files = files.select(
        "source_path",
        F.when(is_readable(), truncate(base64_text("content_base64"), max_chars)).alias(
            "text"
        ),
        F.coalesce(truncate("error", MAX_REASON_CHARS), F.lit("bad content")).alias(
            "reason"
        ),
    )
    tasks = df.select(*keys, F.posexplode("sources")).select(*keys, "pos", "col.*")
    error_text = F.format_string(
        "Unable to capture %s: %s",
        "source_path",
        F.coalesce("reason", F.lit("not found")),
    )
    return lookup_join(tasks, force_shuffle_join(decoded_files), "source_path").select(
        *keys,
        *named(
            position=F.col("pos") + 1,
            task_key=F.coalesce("task_key", F.lit("unknown")),
            source_path="source_path",
            captured=F.isnotnull("text"),
            source_text=F.coalesce("text", error_text),
        ),
    )


def capture(
    runs: DataFrame, files: DataFrame, max_chars: int | None = None
) -> DataFrame:
    """Return one snapshot per run and source: the file's text, or an error message if ``captured`` is false."""
    return _join_source_texts(
        runs, ["run_id", "end_date"], files, max_chars
    ).withColumnRenamed("run_id", "source_run_id")


def with_task_sources(
    runs: DataFrame,
    files: DataFrame,
    keep_notes: bool = True,
    max_chars: int | None = None,
) -> DataFrame:
    """Add each run's snapshots as the ``task_sources`` array and its captured character count as ``source_chars``.

    Runs of the same job usually share a source list. Text is collected once per distinct list, so the
    volume of shuffled text scales with the number of jobs rather than the number of runs.
    """
    # Hashes compress poorly, so reduce shuffle size by using binary instead of hex and deduplicating before hashing.
    list_id = F.unhex(sha256_hex(F.to_json("sources")))
    keyed_runs = runs.withColumn("list_id", list_id)
    source_lists = runs.select("sources").distinct().withColumn("list_id", list_id)
    snapshots = _join_source_texts(source_lists, ["list_id"], files, max_chars)
    entry = F.struct(
        "position",
        named_struct(
            task_key="task_key", path="source_path", source="source_text"
        ).alias("task"),
    )
    snapshots_by_list = (
        (snapshots if keep_notes else snapshots.filter("captured"))
        .groupBy("list_id")
        .agg(
            F.sort_array(F.collect_list(entry))["task"].alias("task_sources"),
            F.sum(F.when(F.col("captured"), F.length("source_text"))).alias(
                "source_chars"
            ),
        )
    )
    return (
        lookup_join(keyed_runs, snapshots_by_list, "list_id")
        .drop("list_id")
        .withColumns(
            {
                "task_sources": F.coalesce("task_sources", F.array()),
                "source_chars": F.zeroifnull("source_chars"),
            }
        )
    )


def find_edited_after_start(
    runs: DataFrame, files: DataFrame, calls: DataFrame
) -> DataFrame:
    """Find sources modified after a run started, whose snapshots may not match the code that ran."""
    last_calls = calls.groupBy(F.col("source_run_id").alias("run_id")).agg(
        F.max("invoked_at").alias("last_call")
    )
    started_runs = runs.filter(F.col("start_ms") > 0).join(last_calls, "run_id", "left")
    started_at = F.timestamp_millis("start_ms")
    modified_at = F.col("modified_at")
    run_sources = started_runs.select(
        "run_id", "start_ms", "end_time", "last_call", explode_distinct_paths()
    )
    return lookup_join(
        run_sources,
        files.select("source_path", "modified_at"),
        "source_path",
        "inner",
        modified_at > started_at,
    ).select(
        "run_id",
        "source_path",
        "modified_at",
        *named(
            edited_after_ms=millis_between(started_at, modified_at),
            during_run=modified_at <= F.col("end_time"),
            before_review=is_true(F.col("last_call") >= modified_at),
        ),
    )
