"""Linear model and bounded training data sampling for the text classifiers.

The model is cumulative-link (proportional odds) regression: ``P(grade > g) = sigmoid(w . x - threshold[g])``
with one weight vector and increasing thresholds. With two grades it reduces to logistic regression.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.llm.frames import broadcast_if_small, select_corpus_columns
from runaudit.session import Stage

# Sparse feature vector for one text: the indices and values of its non-zero entries.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SampleBounds:
    """Training sample limits: at most ``examples`` labelled texts and ``entries`` feature values in total.

    Sampling is deterministic because it follows hash order. Texts are never truncated to fit the limits.
    """

    examples: int = 50_000
    entries: int = 3_000_000


class LinearModel(NamedTuple):
    """Ordinal regression model with shared weights and one threshold per pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: Iterable[Features]) -> np.ndarray:
        """Return the tail probabilities ``P(grade >= 1)``, ``P(grade >= 2)``, etc. for each text."""
        margins = np.array(
            [(self.weights[indices] * values).sum() for indices, values in features]
        )
        return sigmoid(margins[:, None] - self.thresholds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def labelled_texts(docs: DataFrame, labels: DataFrame, stage: Stage) -> DataFrame:
    """Return the ``text`` and ``label`` of each labelled document. ``labels`` must have one row per id."""
    return select_corpus_columns(docs).join(broadcast_if_small(stage(labels)), "doc_id")


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurise: Callable[[str], Features],
    bounds: SampleBounds,
    stage: Stage,
) -> tuple[list[Features], list[int]]:
    """Collect the features and labels of a bounded sample, deduplicated by text and label.

    Features are computed on the executors.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [featurise(text.as_py()) for text in batch["text"]]
            indices = pa.array(
                [vector[0].astype(np.int32).tobytes() for vector in features],
                pa.binary(),
            )
            values = pa.array(
                [vector[1].astype(np.float32).tobytes() for vector in features],
                pa.binary(),
            )
            columns = {
                "version": batch["version"],
                "label": batch["label"],
                "positions": indices,
                "values": values,
            }
            yield pa.record_batch(columns)

    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        bounds.examples
    )
    schema = "version long, label int, positions binary, values binary"
    encoded = labelled_texts(docs, sampled_labels, stage).mapInArrow(encode, schema)
    features, grades, n_entries = [], [], 0
    for row in (
        encoded.dropDuplicates(["version", "label"])
        .orderBy("version", "label")
        .toLocalIterator()
    ):
        indices = np.frombuffer(row.positions, np.int32)
        n_entries += len(indices)
        if n_entries > bounds.entries or len(grades) == bounds.examples:
            break
        features.append((indices, np.frombuffer(row["values"], np.float32)))
        grades.append(row.label)
    return features, grades


def fit(
    features: list[Features],
    grades: list[int],
    n_grades: int,
    dimension: int,
    penalty: float,
) -> LinearModel:
    """Fit the model by minimising the negative log-likelihood plus the L2 term ``penalty / 2 * ||w||^2``.

    One all-zero example is added per grade to keep the thresholds finite when a grade is missing from the data.
    All thresholds after the first are parameterised as log gaps, which keeps them ordered.
    """
    nnz = np.array([len(indices) for indices, _ in features] + [0] * n_grades)
    targets = np.array([*grades, *range(n_grades)])
    row_indices = np.repeat(np.arange(len(targets)), nnz)
    indices, values = map(
        np.concatenate, zip((np.empty(0, np.int32), np.empty(0, np.float32)), *features)
    )
    active_features, col_indices = np.unique(indices, return_inverse=True)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params, [len(active_features), len(active_features) + 1]
        )
        return weights, np.concatenate([first_threshold, np.exp(log_gaps)])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, deltas = unpack(params)
        thresholds = np.concatenate([[-np.inf], np.cumsum(deltas), [np.inf]])
        margins = np.bincount(row_indices, weights[col_indices] * values, len(targets))
        lower = thresholds[targets] - margins
        upper = thresholds[targets + 1] - margins
        # For numerical stability, factor sigmoid(upper) - sigmoid(lower) as sigmoid(upper) * sigmoid(-lower) * scale.
        scale = -np.expm1(lower - upper)
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(scale)).sum()
        grad_lower = sigmoid(lower) + 1 / scale - 1
        grad_upper = -sigmoid(-upper) - 1 / scale + 1
        grad_weights = np.bincount(
            col_indices,
            np.repeat(-grad_lower - grad_upper, nnz) * values,
            len(active_features),
        )
        grad_thresholds = (
            np.bincount(targets, grad_lower)[1:] + np.bincount(targets, grad_upper)[:-1]
        )
        grad_deltas = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], deltas[1:]]
        )
        return loss + penalty / 2 * weights @ weights, np.concatenate(
            [grad_weights + penalty * weights, grad_deltas]
        )

    active_weights, deltas = unpack(
        _minimise_lbfgs(
            loss_and_gradient, np.zeros(len(active_features) + n_grades - 1)
        )
    )
    weights = np.zeros(dimension)
    weights[active_features] = active_weights
    return LinearModel(weights, np.cumsum(deltas))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 200,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the loss converges or ``max_iterations`` is reached."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_lbfgs_direction(gradient, history)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        converged = loss - trial[0] <= 1e-6 * loss
        params, (loss, gradient) = params + step, trial
        if converged:
            break
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
