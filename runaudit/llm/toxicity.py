"""Score toxicity with a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature measures how far an n-gram's count
exceeds its expected count in clean text of the same length. A few insults therefore carry the same weight in long
and short texts, while n-grams that also occur in clean text contribute only when unusually frequent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.llm import frames, linear
from runaudit.llm.counters import count_cells
from runaudit.llm.hashing import distinct
from runaudit.llm.linear import Features, LinearModel, SampleBounds
from runaudit.session import staging

NGRAM_SIZES = (4, 5, 6)
HASH_BITS = 21
BUCKETS = 1 << HASH_BITS
# Tolerated multiple of an n-gram's average rate in clean text, to allow for random variation.
CLEAN_HEADROOM = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramRatios(NamedTuple):
    """Per-bucket n-gram log-count ratios (zero if not indicative of toxicity) and rates in clean text."""

    ratios: np.ndarray
    clean_rates: np.ndarray

    def features(self, text: str) -> Features:
        """Extract the informative n-grams, each weighted by its ratio times the log of its excess frequency."""
        buckets = ngram_buckets(text)
        active_buckets, counts = np.unique(
            buckets[self.ratios[buckets] != 0], return_counts=True
        )
        excess = (1 + counts) / (
            1 + CLEAN_HEADROOM * self.clean_rates[active_buckets] * len(buckets)
        )
        return active_buckets, self.ratios[active_buckets] * np.log2(
            np.maximum(excess, 1)
        )


class ToxicityModel(NamedTuple):
    """A trained classifier. It holds only arrays, so it can be pickled and used on any corpus."""

    grams: NgramRatios
    classifier: LinearModel


def ngram_buckets(text: str) -> np.ndarray:
    """Return the hash bucket of each character n-gram in the lowercased text, treating control characters as spaces."""
    code_points = np.maximum(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32), ord(" ")
    )
    hashes = code_points * _HASH_MULTIPLIER
    buckets = []
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            buckets.append(hashes >> (32 - HASH_BITS))
    return np.concatenate(buckets)


def train(
    docs: DataFrame,
    labels: DataFrame,
    smoothing: float = 5.0,
    min_g_statistic: float = 10.0,
    min_ratio: float = 1.0,
    penalty: float = 1.0,
    bounds: SampleBounds = SampleBounds(),
) -> ToxicityModel:
    """Train a toxicity classifier on ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Ratios are computed over all labelled documents; only the weights are fitted on a sample limited by ``bounds``.
    See ``log_count_ratios`` for ``smoothing`` and ``min_g_statistic``. Only n-grams with a ratio above ``min_ratio``
    become features, so benign text cannot offset toxic text and the features stay sparse as the training set grows.

    Labels that are null, out of range or have no matching document are ignored. Conflicting labels resolve to toxic.
    A model trained with no toxic examples always predicts 0.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.dropna()
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    with staging(docs.sparkSession) as stage:
        counts = count_cells(
            linear.labelled_texts(docs, doc_labels, stage), _cells_by_label, 2 * BUCKETS
        )
        clean_counts, toxic_counts = counts.reshape(2, BUCKETS)
        ratios = log_count_ratios(
            clean_counts, toxic_counts, smoothing, min_g_statistic
        )
        clean_rates = (clean_counts / max(clean_counts.sum(), 1)).astype(np.float32)
        ngram_ratios = NgramRatios(np.where(ratios > min_ratio, ratios, 0), clean_rates)
        features, targets = linear.sample_examples(
            docs, doc_labels, ngram_ratios.features, bounds, stage
        )
    if 1 not in targets:
        return ToxicityModel(
            ngram_ratios, LinearModel(np.zeros(BUCKETS), np.array([np.inf]))
        )
    return ToxicityModel(
        ngram_ratios, linear.fit(features, targets, 2, BUCKETS, penalty)
    )


def log_count_ratios(
    clean_counts: np.ndarray,
    toxic_counts: np.ndarray,
    smoothing: float,
    min_g_statistic: float,
) -> np.ndarray:
    """Compute each bucket's toxic-to-clean log-count ratio from its document frequencies.

    Each bucket gets ``smoothing`` pseudocounts, split in proportion to the class totals, which shrinks rare buckets
    towards zero. Buckets whose G statistic (against equal rates in both classes) is below ``min_g_statistic`` are
    zeroed: a long text has tens of thousands of them, and their noise would dominate the few informative ones.
    """
    ratios = np.zeros(len(clean_counts), np.float32)
    if not (clean_counts.any() and toxic_counts.any()):
        return ratios
    observed_buckets = np.flatnonzero(clean_counts + toxic_counts)
    counts = np.stack([clean_counts[observed_buckets], toxic_counts[observed_buckets]])
    class_priors = counts.sum(axis=1, keepdims=True) / counts.sum()
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_priors * counts.sum(axis=0)))
    ).sum(axis=0)
    log_rates = np.log(counts / class_priors + smoothing)
    ratios[observed_buckets] = np.where(
        g_statistic >= min_g_statistic, log_rates[1] - log_rates[0], 0
    )
    return ratios


def predict_probability(model: ToxicityModel) -> Column:
    """Return the probability that the ``text`` column is toxic. Null or empty text gets the baseline (no-feature) probability.

    Rows are scored independently and without truncation, so ids, duplicates, other columns and table size have no effect.
    """

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.classifier.tails(
                model.grams.features(text.as_py()) for text in texts
            )[:, 0]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream reference.
    return predict_toxicity.asNondeterministic()(frames.text())


def _cells_by_label(rows: pa.RecordBatch) -> np.ndarray:
    examples = zip(rows["text"].to_pylist(), rows["label"].to_pylist())
    return np.concatenate(
        [distinct(ngram_buckets(text)) + label * BUCKETS for text, label in examples]
    )
