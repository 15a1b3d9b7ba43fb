"""Predict policy violations in source code from past verdicts, so the riskiest jobs are reviewed first.

A violation is typically a line or two in a long file. Summing the weights of all token trigrams would dilute
that signal, so each job is scored using only its maximum and minimum trigram weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import bind_once, named
from runaudit.functions.numbers import sigmoid
from runaudit.operators.relational import lookup_join, force_shuffle_join
from runaudit.operators.reviews import get_latest_calls, with_sections
from runaudit.operators.runs import source_tasks
from runaudit.operators.snapshots import explode_distinct_paths
from runaudit.session import materialize

# Smoothing prior: a pseudo-count of jobs at the base rate, which shrinks the weights of rare trigrams.
PRIOR_JOBS = 10.0

_STRING_OR_COMMENT = r"""('[^'\r\n]*'|"[^"\r\n]*")|(?:--|#)[^\r\n]*"""
_TOKEN = r"(?U)\w+|[^\w\s]"


def compute_majority_verdicts(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Label jobs by majority vote: ``flagged`` if FAIL verdicts outnumber PASS verdicts. Ties are dropped."""
    verdicts = get_latest_calls(with_sections(calls), "source_run_id").select(
        *named(run_id="source_run_id"), "verdict"
    )
    fail_margin = F.count_if(F.col("verdict") == "FAIL") - F.count_if(
        F.col("verdict") == "PASS"
    )
    votes = (
        runs.join(verdicts, "run_id").groupBy("job_id").agg(fail_margin.alias("lead"))
    )
    return votes.filter(F.col("lead") != 0).select(
        "job_id", (F.col("lead") > 0).alias("flagged")
    )


def _hash_token_trigrams(texts: DataFrame) -> DataFrame:
    """Return the distinct token trigram hashes of each source file, ignoring comments and case."""

    def hash_trigrams(tokens: Column) -> Column:
        return F.transform(
            tokens,
            lambda token, i: F.xxhash64(
                token, F.get(tokens, i + 1), F.get(tokens, i + 2)
            ),
        )

    code = F.lower(F.regexp_replace("source_text", _STRING_OR_COMMENT, "$1 "))
    trigrams = F.array_distinct(
        bind_once(F.regexp_extract_all(code, F.lit(_TOKEN), 0), hash_trigrams)
    )
    # Rebalance for parallelism: source code compresses so well that the scan yields very few partitions.
    return texts.hint("rebalance").select("source_path", trigrams.alias("phrases"))


def _build_labelled_examples(
    labels: DataFrame, catalog: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each labelled job that has readable code, with the trigram hashes of all its files in ``phrases``."""
    labelled_jobs = catalog.join(labels, "job_id").withColumn(
        "sources", source_tasks("tasks")
    )
    file_trigrams = force_shuffle_join(_hash_token_trigrams(texts))
    job_files = lookup_join(
        labelled_jobs.select("job_id", "flagged", explode_distinct_paths()),
        file_trigrams,
        "source_path",
        "inner",
    )
    trigrams = F.array_distinct(F.flatten(F.collect_list("phrases")))
    return job_files.groupBy("job_id", "flagged").agg(trigrams.alias("phrases"))


def predict_source_risk(
    labels: DataFrame, catalog: DataFrame, texts: DataFrame, is_held_out: Column
) -> DataFrame:
    """Predict ``risk`` for the held-out labelled jobs with readable code, training on the remaining jobs."""
    examples = materialize(_build_labelled_examples(labels, catalog, texts))
    job_count = F.count("*")
    flagged_count = F.count_if("flagged")
    (base_rate,) = (
        examples.filter(~is_held_out).agg((flagged_count + 1) / (job_count + 2)).first()
    )
    base_log_odds = math.log(base_rate / (1 - base_rate))

    job_trigrams = examples.select(
        "job_id", "flagged", F.explode_outer("phrases").alias("phrase")
    )
    log_odds = F.log(
        (flagged_count + PRIOR_JOBS * base_rate)
        / (job_count - flagged_count + PRIOR_JOBS * (1 - base_rate))
    )
    weights = (
        job_trigrams.filter(~is_held_out)
        .groupBy("phrase")
        .agg((log_odds - base_log_odds).alias("weight"))
    )
    risk = sigmoid(base_log_odds + F.zeroifnull(F.max("weight") + F.min("weight")))
    return (
        lookup_join(job_trigrams.filter(is_held_out), weights, "phrase")
        .groupBy("job_id", "flagged")
        .agg(risk.alias("risk"))
    )
