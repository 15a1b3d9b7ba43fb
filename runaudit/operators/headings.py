"""Classify messages by heading, using manually labelled messages as training data.

Each character 4-gram votes for the headings in which it is over-represented. This needs no dictionary or
tokenizer, so it is language-independent and robust to typos. Free-text comments and table names are spread
evenly across headings, so they carry no weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import named
from runaudit.operators.relational import lookup_join, top_per_key
from runaudit.session import materialize

# Minimum score to assign a heading: its weighted votes as a fraction of the message's n-gram count.
MIN_SUPPORT = 0.08
HINT_SUPPORT = 0.25


def _char_ngrams() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(
            F.format_string(" %s ", "template"), F.lit("(?s)(?=(.{4})).")
        )
    )


def predict(
    templates: DataFrame, training_df: DataFrame, hints: DataFrame | None = None
) -> DataFrame:
    """Predict a ``heading`` for the distinct (``origin``, ``template``) rows that resemble ``training_df`` examples.

    A heading is assigned only to messages from the most common origin among its examples. ``hints`` suggest a
    heading for some templates, which is used unless the examples strongly support another.
    """
    training_df = materialize(training_df.select("origin", "template", "heading"))
    total_examples = training_df.agg(F.count("*")).scalar()
    most_common_origin = F.mode("origin", deterministic=True)
    heading_stats = training_df.groupBy("heading").agg(
        *named(examples=F.count("*"), origin=most_common_origin)
    )
    ngram_counts = (
        training_df.select("heading", F.explode(_char_ngrams()).alias("gram"))
        .groupBy("gram", "heading")
        .count()
    )
    ngram_counts = lookup_join(
        lookup_join(
            ngram_counts,
            ngram_counts.groupBy("gram").agg(F.sum("count").alias("all")),
            "gram",
        ),
        heading_stats,
        "heading",
    )
    prior = F.col("examples") / (total_examples + 1)
    lift = ((F.col("count") + prior) / (F.col("all") + 1) - prior) / (1 - prior)
    ngram_weights = ngram_counts.select(
        "origin", "gram", "heading", lift.alias("lift")
    ).filter("lift > 0")

    # Replace each template with its hash so the explode does not copy the full text for every n-gram.
    hashed = templates.withColumn("hash", F.xxhash64("template"))
    ngrams = hashed.select(
        "origin", "hash", F.size(_char_ngrams()).alias("grams"), "template"
    )
    ngrams = ngrams.select(
        "origin", "hash", "grams", F.explode(_char_ngrams()).alias("gram")
    )
    support = F.sum(
        (F.col("lift") ** 2 / F.col("grams")).cast("decimal(18, 15)")
    ).alias("support")
    scores = (
        lookup_join(ngrams, ngram_weights, ["origin", "gram"], "inner")
        .groupBy("origin", "hash", "heading")
        .agg(support)
    )
    if hints is not None:
        hint_scores = hints.select(
            "origin", F.xxhash64("template"), "heading", F.lit(HINT_SUPPORT)
        )
        scores = (
            scores.union(hint_scores)
            .groupBy("origin", "hash", "heading")
            .agg(F.sum("support").alias("support"))
        )
    predictions = top_per_key(
        scores.filter(F.col("support") >= MIN_SUPPORT),
        ["origin", "hash"],
        [F.desc("support"), "heading"],
    )
    return hashed.join(predictions, ["origin", "hash"]).drop("hash", "support")
