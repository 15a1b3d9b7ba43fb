"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the output of the previous stage and the data directory. All stages except the
last preserve the input columns, regardless of name, and pass their nulls through. Every stage processes the full
text, treats null text as empty, handles a null id like any other id, and returns empty output for empty input.
Duplicate rows are kept or dropped together, except in near-duplicate removal, which keeps only one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm import (
    byte_pairs,
    decontamination,
    frames,
    jaccard,
    line_index,
    queries,
    toxicity,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    return docs.filter(
        toxicity.predict_probability(queries.train_toxicity_model(spark, sf_dir))
        < queries.TOXICITY_THRESHOLD
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in at least ten documents, and drop any document left blank as a result.

    ``n_chars`` is recomputed from the cleaned text. Documents that were already null or blank are unchanged.
    """
    original_col = frames.unique_column_name(docs, "original")
    cleaned_df = line_index.remove_boilerplate(
        docs.select("doc_id", "text", F.struct("*").alias(original_col))
    )
    is_unchanged = F.size("dropped_lines") == 0
    updated_row = F.col(original_col).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col(original_col)).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity on five-word shingles and keep the lowest-id row per cluster.

    Documents with no words are not clustered and are always kept.
    """
    return jaccard.deduplicate(docs, jaccard.SimilarityConfig(words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item."""
    return decontamination.remove_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark"), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids with digests of the ids and the decoded text. Null or empty text has no tokens.

    The ids are materialized before decoding so that no task needs memory for both steps.
    """
    ranks = byte_pairs.read_ranks(queries.VOCABULARY)
    return queries.with_token_digests(
        frames.stored(byte_pairs.encode(docs, ranks)), ranks
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to the shared directory as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frames.stored(stage(spark, docs, sf_dir))
    return docs
