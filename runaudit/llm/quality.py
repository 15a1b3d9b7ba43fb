"""Score text quality with an ordinal regression model trained on human ratings.

A single weight vector over hashed text features produces a latent score, and ordered thresholds map that score to
grades (McCullagh, "Regression Models for Ordinal Data", 1980). Unlike separate per-grade classifiers, this
guarantees consistent probabilities across grades.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.llm import frames, linear
from runaudit.llm.hashing import differs_from_previous
from runaudit.llm.linear import Features, LinearModel, SampleBounds
from runaudit.session import staging

HASH_BITS = 17
BUCKETS = 1 << HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maps bytes to character shapes: lowercase and non-ASCII to "a", uppercase to "A", digits to "0".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


def features(text: str) -> Features:
    """Extract hashed features: words, character-shape trigrams, and length and lexical diversity indicators.

    Words and shapes use the square root of their relative frequency, which normalises for text length.
    """
    encoded = text.encode()
    word_hashes = np.fromiter(map(zlib.crc32, encoded.lower().split()), np.uint32)
    shapes = np.frombuffer(encoded.translate(_CHAR_SHAPE_TABLE), np.uint8).astype(
        np.uint32
    )
    word_keys, word_values = _sqrt_frequencies(word_hashes)
    shape_keys, shape_values = _sqrt_frequencies(
        shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]
    )
    indicators = [
        b"length %d" % len(word_hashes).bit_length(),
        b"variety %d" % (10 * len(word_keys) // max(len(word_hashes), 1)),
    ]
    keys = np.concatenate(
        [word_keys, shape_keys, np.fromiter(map(zlib.crc32, indicators), np.uint32)]
    )
    return (keys * _HASH_MULTIPLIER) >> (32 - HASH_BITS), np.concatenate(
        [word_values, shape_values, np.ones(len(indicators))]
    )


def train(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    penalty: float = 0.1,
    bounds: SampleBounds = SampleBounds(examples=10_000),
) -> LinearModel:
    """Fit the model on a sample of ``ratings`` (``doc_id`` and ``grade``, where 0 is worst), limited by ``bounds``.

    Ratings that are null, out of range or have no matching document are ignored. Multiple ratings for the same
    id are averaged and rounded. With no ratings, the model predicts a uniform distribution over grades.
    """
    if n_grades < 2:
        raise ValueError("A scale needs at least two grades")
    valid_ratings = ratings.select(
        F.col("doc_id").cast("long"), F.col("grade").cast("int")
    ).dropna()
    valid_ratings = valid_ratings.filter(F.col("grade").between(0, n_grades - 1))
    mean_ratings = valid_ratings.groupBy("doc_id").agg(
        F.round(F.avg("grade")).cast("int").alias("label")
    )
    with staging(docs.sparkSession) as stage:
        examples, grades = linear.sample_examples(
            docs, mean_ratings, features, bounds, stage
        )
    return linear.fit(examples, grades, n_grades, BUCKETS, penalty)


def grade(
    docs: DataFrame,
    model: LinearModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (the probability of grade >= ``min_grade``) and a ``keep`` flag.

    ``keep`` is true when that probability is at least ``min_probability``. Null text is treated as empty.
    Rows are scored independently and without truncation, so null ids and duplicate rows have no effect. Empty input
    gives empty output. The three output columns are overwritten if present; all other columns are preserved.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")

    @F.arrow_udf("array<double>")
    def predict_tail_probs(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.tails(features(text.as_py()) for text in texts).tolist(),
            pa.list_(pa.float64()),
        )

    probs_col = frames.unique_column_name(docs, "tails")
    output_columns = {
        "expected_grade": F.aggregate(
            probs_col, F.lit(0.0), lambda acc, prob: acc + prob
        ),
        "tail_probability": F.col(probs_col)[min_grade - 1],
        "keep": F.col(probs_col)[min_grade - 1] >= min_probability,
    }
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream reference.
    return (
        docs.withColumn(
            probs_col, predict_tail_probs.asNondeterministic()(frames.text())
        )
        .withColumns(output_columns)
        .drop(probs_col)
    )


def _sqrt_frequencies(keys: np.ndarray) -> Features:
    sorted_keys = np.sort(keys)
    group_starts = np.flatnonzero(differs_from_previous(sorted_keys))
    return sorted_keys[group_starts], np.sqrt(
        np.diff(group_starts, append=len(keys)) / max(len(keys), 1)
    )
