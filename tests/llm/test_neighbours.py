"""Tests for nearest-neighbour search, using brute-force search as the reference."""

import numpy as np
import pytest

from runaudit.llm import neighbours, queries
from runaudit.llm.centroids import build_graph, l2_normalise
from runaudit.llm.neighbours import IndexConfig

SCHEMA = "vec_id long, embedding array<float>, vector string, id string"


def table(spark, rows):
    return spark.createDataFrame(
        [(vec_id, vector, "extra", "extra") for vec_id, vector in rows], SCHEMA
    )


def compute_recall(results, rows, query_ids, k):
    """Validate the ranks, order and scores of the results, then return recall@k."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        scores = dict(
            zip(
                ids.tolist(),
                np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1],
            )
        )
        expected_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        matches = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in matches] == list(range(1, len(expected_ids) + 1))
        assert all(
            row.score == scores[row.vec_id] and row.vec_id != query_id
            for row in matches
        )
        hits += len({row.vec_id for row in matches} & set(expected_ids))
    return hits / len(results)


def test_recall_with_varying_norms_skewed_duplicates_and_split_lists(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    vectors = (centres + rng.normal(size=(3000, 16))) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = neighbours.build_index(
        table(spark, rows), IndexConfig(list_size=16, sample_size=1000, block_size=24)
    )
    probe_config = index.calibrate(table(spark, rows[1::20]), k=10)
    results = index.search(table(spark, rows[::20]), 10, probe_config).collect()

    assert probe_config.measured_recall >= 0.97 and probe_config.most < len(index.sizes)
    assert compute_recall(results, rows, range(0, 3000, 20), 10) >= 0.9
    assert (
        index.members.count() == 3000
        and index.own_sizes.sum() == 2001 < index.sizes.sum()
    )


def test_ignores_invalid_and_duplicate_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (2, [1.0, -5.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = table(
        spark,
        [
            *valid_rows,
            *enumerate(invalid_vectors, 10),
            (None, [9.0, 9.0]),
            valid_rows[1],
            (3, [2.0, 0.0]),
        ],
    )
    results = neighbours.nearest(df, df, k=20).collect()
    assert compute_recall(results, valid_rows, range(5), 20) == 1
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == [2, 3, 4, 1]


@pytest.mark.parametrize("asked", [[], [(0, [1.0])]])
def test_single_vector_has_no_neighbours(spark, asked):
    assert (
        neighbours.nearest(
            table(spark, asked), table(spark, [(0, [1.0])]), k=3
        ).collect()
        == []
    )


def test_graph_finds_nearest_centroids_and_lists_are_balanced():
    points = l2_normalise(np.random.default_rng(0).normal(size=(20_000, 16)))
    graph = build_graph(points, 500)
    exact_assignments = (points @ graph.centroids.T).argmax(axis=1)
    assert (
        np.mean(graph.nearest(points[:1000], 1)[0][:, 0] == exact_assignments[:1000])
        > 0.98
    )
    assert np.bincount(exact_assignments).max() < 2 * 20_000 / 500


def test_query_meets_recall_target(spark, sample_dir, sample_rows):
    rows = sample_rows("embeddings", "vec_id", "embedding")
    results = queries.nearest_neighbours(spark, sample_dir).collect()
    assert (
        compute_recall(
            results, rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
        )
        >= 0.9
    )
