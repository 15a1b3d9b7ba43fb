"""Predefined queries that each apply one corpus operator to a full table and return per-row results.

The input folder contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``. Output
digests are lowercase hex SHA-256, so two runs can be compared without transferring the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm import (
    byte_pairs,
    decontamination,
    jaccard,
    line_index,
    neighbours,
    personal_data,
    quality,
    repeated_text,
    secret_scan,
    toxicity,
)
from runaudit.session import new_scratch_path

VOCABULARY = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """Return whether a row is in the 20% holdout split excluded from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the holdout split."""
    return toxicity.train(
        read(spark, folder, "documents"),
        read(spark, folder, "labels").filter(~held_out()),
    )


def with_token_digests(encoded: DataFrame, ranks: byte_pairs.Ranks) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the token count, and digests of the ids (32-bit little-endian) and decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(
            byte_pairs.packed(F.col("token_ids"), ranks, encoded.sparkSession), 256
        ).alias("ids_sha256"),
        F.sha2(
            byte_pairs.decode(F.col("token_ids"), ranks, encoded.sparkSession), 256
        ).alias("decoded_sha256"),
        "token_ids",
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, and spans for all rules."""
    ledger = secret_scan.Ledger(spark, new_scratch_path(spark, "secret-ledger"))
    scanned = ledger.scan(read(spark, folder, "documents").select("doc_id", "text"))
    return _build_span_report(scanned, [rule.kind for rule in secret_scan.BASE_RULES])


def grade_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of acceptable quality, and ``keep`` flag.

    Grades combine the quality and toxicity labels: 0 is low quality, 1 is acceptable but toxic, 2 is acceptable and non-toxic.
    """
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").filter(~held_out())
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    graded = quality.grade(
        docs,
        quality.train(docs, labels.select("doc_id", grade.alias("grade")), n_grades=3),
    )
    return graded.select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "keep",
        held_out().alias("held_out"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest for the base kinds, and spans for all kinds."""
    return _build_span_report(
        personal_data.find(read(spark, folder, "documents")), personal_data.BASE_KINDS
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20, excluding itself."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def encode_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """BPE-encode each document and return its token count and digests of the token ids and decoded bytes."""
    ranks = byte_pairs.read_ranks(VOCABULARY)
    return with_token_digests(
        byte_pairs.encode(read(spark, folder, "documents"), ranks), ranks
    ).drop("token_ids")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with at least 90% Jaccard similarity on 3-word shingles."""
    return jaccard.find_components(
        read(spark, folder, "documents"), jaccard.SimilarityConfig(words=3, percent=90)
    )


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages, returning the cleaned text, removed spans and removed character count."""
    cleaned = repeated_text.remove_repeats(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    n_removed_chars = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id", n_removed_chars.alias("n_removed_chars"), "removed", "text"
    )


def remove_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines shared by ten or more documents, returning total and dropped line counts and a digest of the remaining text."""
    cleaned = line_index.remove_boilerplate(
        read(spark, folder, "documents"), min_documents=10
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = toxicity.predict_probability(train_toxicity_model(spark, folder))
    scored = read(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def find_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report contamination per document: the number of words covered by benchmark 10-grams, and the matching items."""
    overlap = decontamination.find_overlap(
        read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=10
    )
    return overlap.select(
        "doc_id",
        decontamination.word_count().alias("n_words"),
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _build_span_report(scanned: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
