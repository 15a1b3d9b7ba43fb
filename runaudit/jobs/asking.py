"""Send prompts to a model and cache its replies to avoid paying for the same prompt twice."""

from __future__ import annotations

import time
from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import utc_date
from runaudit.operators import questions, reviews, snapshots
from runaudit.operators.models import REPLY_DDL, Model, FlushPolicy
from runaudit.operators.policies import Policy
from runaudit.session import materialize, staging
from runaudit.sources import tables
from runaudit.sources.store import Store
from runaudit.sources.tables import BY_REQUEST, BY_RUN, DAY, END_DATE, Table

REVIEW_REPLIES = Table(
    "review_replies",
    f"source_run_id bigint, call_id bigint, {REPLY_DDL}",
    BY_RUN,
    END_DATE,
)
QUESTION_REPLIES = Table(
    "question_replies",
    f"request_id bigint, call_id bigint, {REPLY_DDL}",
    BY_REQUEST,
    DAY,
)
# These tables buffer replies, one partition per batch, until a single merge moves them to the target table.
PENDING_REVIEWS, PENDING_ANSWERS = (
    Table(
        f"{table.name}_pending",
        f"{table.ddl}, {table.partition} date, portion int",
        table.key,
        "portion",
    )
    for table in (REVIEW_REPLIES, QUESTION_REPLIES)
)
_PENDING_TABLES = {REVIEW_REPLIES: PENDING_REVIEWS, QUESTION_REPLIES: PENDING_ANSWERS}


def _call_and_store_in_batches(
    store: Store, table: Table, calls: DataFrame, model: Model, max_tokens: int
) -> None:
    """Call the model and persist the replies after each batch. No batch reads or writes another batch's rows.

    Prompts are staged to files without a shuffle, and each batch reads one or more of those files.
    """
    (key,) = table.key
    flush_policy = (
        model.calls_per_write
        if isinstance(model.calls_per_write, FlushPolicy)
        else FlushPolicy(model.calls_per_write, 0)
    )
    file_name = F.col("_metadata.file_name")
    with staging(store.spark) as stage:
        staged_calls = stage(calls, maxRecordsPerFile=flush_policy.calls)
        files, batch_size, batch_index = (
            deque(sorted(staged_calls.groupBy(file_name).count().collect())),
            flush_policy.calls,
            0,
        )
        while files:
            start_time = time.monotonic()
            replies = model.respond(
                staged_calls.filter(file_name.isin(_pop_file_batch(files, batch_size))),
                key,
                max_tokens,
            )
            # Most passes have only one batch, so write the first directly to the target table.
            if batch_index == 0:
                stored_replies = store.upsert(table, replies)
            else:
                partition_date = (
                    F.col(table.partition)
                    if table.partition in replies.columns
                    else F.lit(None).cast("date")
                )
                pending_replies = replies.withColumns(
                    {table.partition: partition_date, "portion": F.lit(batch_index)}
                )
                stored_replies = store.append(_PENDING_TABLES[table], pending_replies)
            if files and flush_policy.seconds:
                batch_size = flush_policy.next_portion(
                    stored_replies.filter(F.isnull("error")).count(),
                    time.monotonic() - start_time,
                )
            batch_index += 1
    if batch_index > 1:
        _merge_pending(store, table)


def _pop_file_batch(files: deque[tuple[str, int]], size: int) -> list[str]:
    """Pop files totaling at most ``size`` rows and return their names. The first file is always included."""
    file_names = []
    while files and (not file_names or files[0][1] <= size):
        file_name, row_count = files.popleft()
        file_names.append(file_name)
        size -= row_count
    return file_names


def _merge_pending(store: Store, table: Table) -> None:
    """Upsert pending replies into the target table, then clear them. Idempotent, so safe to retry after a crash."""
    pending_table = _PENDING_TABLES[table]
    if (
        not store.exists(pending_table)
        or (replies := store.read(pending_table)).isEmpty()
    ):
        return
    has_partition_dates = not replies.filter(F.isnotnull(table.partition)).isEmpty()
    store.upsert(
        table, replies if has_partition_dates else replies.drop(table.partition)
    )
    store.overwrite(pending_table, pending_table.empty(store.spark))


def get_or_request_replies(
    store: Store,
    table: Table,
    lookup_keys: DataFrame,
    prompts: DataFrame,
    model: Model,
    max_tokens: int,
) -> DataFrame:
    """Call the model for uncached prompts, then return the stored replies matching ``lookup_keys``.

    A call is identified by the table key, the model name and the prompt. A changed prompt triggers a new
    call, but a failed call is not retried. Replies are persisted per batch, so a crash repeats at most
    one batch of calls.
    """
    (key,) = table.key
    _merge_pending(store, table)
    calls = prompts.withColumn("call_id", F.xxhash64(key, F.lit(model.name), "prompt"))
    uncached_calls = calls.join(
        store.matching(table, lookup_keys), [key, "call_id"], "left_anti"
    )
    if model.calls_per_write is None:
        store.upsert(table, model.respond(uncached_calls, key, max_tokens))
    else:
        _call_and_store_in_batches(store, table, uncached_calls, model, max_tokens)
    return store.matching(table, lookup_keys)


def get_or_request_reviews(
    store: Store,
    runs: DataFrame,
    prompt_inputs: DataFrame,
    prompt: Column,
    model: Model,
) -> DataFrame:
    """Return each run's review, requesting uncached ones with ``prompt`` evaluated on ``prompt_inputs``."""
    run_columns = F.col("run_id").alias("source_run_id"), END_DATE
    prompts = prompt_inputs.select(*run_columns, prompt.alias("prompt"))
    return get_or_request_replies(
        store,
        REVIEW_REPLIES,
        runs.select(*run_columns),
        prompts,
        model,
        reviews.MAX_REVIEW_TOKENS,
    )


def review_sources(
    store: Store,
    runs: DataFrame,
    policy: Policy,
    model: Model,
    max_chars: int | None = None,
) -> DataFrame:
    """Return the model's review of each run, based only on the business rules and its readable source files."""
    files = store.read(tables.WORKSPACE_FILES)
    runs_with_sources = snapshots.with_task_sources(
        runs, files, keep_notes=False, max_chars=max_chars
    )
    return get_or_request_reviews(
        store, runs, runs_with_sources, reviews.build_source_prompt(policy), model
    )


def answer_questions(store: Store, model: Model) -> DataFrame:
    """Return each console question's answer, or the reason it has none. Only valid questions go to the model."""
    question_requests = materialize(
        questions.extract_questions(store.read(tables.CONSOLE_REQUESTS))
    )
    request_dates = question_requests.select(
        "request_id", utc_date("received_at").alias(DAY)
    )
    prompts = questions.build_prompts(
        question_requests, store.read(tables.RUN_REPORTS)
    ).select("request_id", "prompt")
    replies = get_or_request_replies(
        store,
        QUESTION_REPLIES,
        request_dates,
        prompts.join(request_dates, "request_id"),
        model,
        questions.MAX_ANSWER_TOKENS,
    )
    return questions.resolve_outcomes(question_requests, replies)
