"""Approximate maximum inner product search (MIPS) over balanced posting lists.

Based on Chen et al., "SPANN" (2021). Vectors near a cluster boundary are replicated across several lists,
centroids are searched through an in-memory graph, and a query probes only the lists whose centroid distance is
within a given ratio of the smallest one. Vectors are augmented with one extra coordinate to equalise their norms,
which reduces MIPS to nearest neighbour search.

Inputs need the columns ``vec_id`` and ``embedding``; others are ignored. A row is dropped if its id is null, or
its vector is null, is all zeros, does not have the most common dimension, or contains a null or non-finite value.
Rows are deduplicated by id, keeping the smallest vector. The result is empty if there are no valid vectors or queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.llm.centroids import CentroidGraph, build_graph, l2_normalise
from runaudit.llm.frames import stored
from runaudit.llm.hashing import to_list_array
from runaudit.operators.relational import lookup_join, top_per_key

_BATCH_ROWS = 2048
_RANKINGS_SCHEMA = "query long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for a vector index.

    Each list holds about ``list_size`` vectors before replication, or more once ``max_lists`` is reached. Centroids
    are fitted on at most ``sample_size`` vectors, the only ones collected to the driver. A vector is assigned to up
    to ``replicas`` lists whose squared distance is within ``replica_ratio`` of the minimum. A task multiplies about
    ``block_size`` queries by as many vectors at a time, regardless of query skew or list size.
    """

    list_size: int = 64
    max_lists: int = 8192
    sample_size: int = 65_536
    replicas: int = 8
    replica_ratio: float = 1.5
    block_size: int = 2048


class ProbeConfig(NamedTuple):
    """Per-query limits on the posting lists to probe.

    A query probes its ``least`` nearest lists, and up to ``most`` within ``ratio`` of the minimum squared distance.
    """

    least: int
    most: int
    ratio: float
    measured_recall: float | None = None


@dataclass(frozen=True)
class VectorIndex:
    """Materialised posting lists over deduplicated vectors, each keyed by its smallest ``vec_id``.

    ``members`` maps each ``vec_id`` to that canonical ``id``. ``postings`` maps each ``id`` to its ``vector``
    and ``lists``.
    """

    members: DataFrame
    postings: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray
    own_sizes: np.ndarray
    layout: IndexConfig

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.97, sample_size: int = 256
    ) -> ProbeConfig:
        """Return the tightest probe limits that reach the target ``recall`` on up to ``sample_size`` queries.

        Ground-truth neighbours come from a brute-force scan of all indexed vectors.
        """
        sample = _sample(self._distinct_queries(queries)[1], sample_size)
        if not len(sample):
            return ProbeConfig(1, 1, 1.0)
        ground_truth = _exact_top_k(sample, self.postings, k + 1).filter("id <> query")
        ground_truth = (
            self.postings.join(F.broadcast(ground_truth), "id")
            .select("query", "lists")
            .collect()
        )
        if not ground_truth:
            return ProbeConfig(1, 1, 1.0)

        distances = np.maximum(
            2
            - 2
            * _augment_query_vectors(_to_matrix(sample["vector"]))
            @ self.graph.centroids.T,
            1e-6,
        )
        dists_by_query = dict(zip(sample["id"].to_pylist(), distances))
        list_dists = [
            (dists_by_query[row.query], dists_by_query[row.query][row.lists].min())
            for row in ground_truth
        ]
        ranks = np.array(
            [
                np.count_nonzero(all_dists <= nearest_dist)
                for all_dists, nearest_dist in list_dists
            ]
        )
        ratios = np.array(
            [nearest_dist / all_dists.min() for all_dists, nearest_dist in list_dists]
        )
        min_probes, max_probes = np.quantile(
            ranks, [0.9 * recall, (3 + recall) / 4], method="higher"
        )
        required_ratios = np.where(
            ranks <= min_probes, 1, np.where(ranks <= max_probes, ratios, np.inf)
        )
        ratio = float(np.quantile(required_ratios, recall, method="higher")) * (
            1 + 1e-5
        )
        return ProbeConfig(
            int(min_probes),
            int(max_probes),
            ratio,
            float(np.mean(required_ratios <= ratio)),
        )

    def search(
        self, queries: DataFrame, k: int, probe_config: ProbeConfig
    ) -> DataFrame:
        """Return the top ``k`` matches per query (or all, if fewer), excluding the vector with the query's own id.

        The output has ``query_id``, a one-based ``rank``, ``vec_id`` and the exact inner product as ``score``. Ties
        are broken by ascending id. Duplicate query vectors are searched only once.
        """
        id_map, distinct_queries = self._distinct_queries(queries)
        candidates = self._best(
            self._probes(distinct_queries, k + 1, probe_config), k + 1
        )
        top_members = top_per_key(self.members, ["id"], [F.col("vec_id")], k + 1)
        order = [F.desc("score"), F.col("vec_id")]
        matches = top_per_key(
            lookup_join(candidates, top_members, "id", "inner"), ["query"], order, k + 1
        )
        results = lookup_join(
            id_map.toDF("query_id", "query"), matches, "query", "inner"
        ).filter("vec_id <> query_id")
        return top_per_key(results, ["query_id"], order, k, "rank").select(
            "query_id", "rank", "vec_id", "score"
        )

    def _distinct_queries(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        return _deduplicate_vectors(
            _filter_valid_vectors(queries), self.graph.centroids.shape[1] - 1
        )

    def _probes(self, queries: DataFrame, k: int, config: ProbeConfig) -> DataFrame:
        """Materialise the queries with the ``lists`` to probe, selecting enough lists to cover ``k`` vectors."""
        graph, primary_sizes = self.graph, self.own_sizes
        n_candidates = max(config.most, k + np.count_nonzero(primary_sizes == 0))

        def select_lists(vectors: np.ndarray) -> list[np.ndarray]:
            list_ids, distances = graph.nearest(
                _augment_query_vectors(vectors), n_candidates
            )
            ranks = np.arange(list_ids.shape[1])
            in_range = (ranks < config.least) | (ranks < config.most) & (
                distances <= config.ratio * distances[:, :1]
            )
            needed_for_k = (
                np.cumsum(primary_sizes[list_ids], axis=1) - primary_sizes[list_ids] < k
            )
            return [row[mask] for row, mask in zip(list_ids, in_range | needed_for_k)]

        return stored(queries.withColumn("lists", _assign_posting_lists(select_lists)))

    def _best(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` distinct vectors in each query's probed lists, as ``query``, ``id`` and ``score``."""
        block_size = self.layout.block_size
        query_df = probes.select("id", "vector", F.explode("lists").alias("list"))
        n_parts = F.from_json(
            F.lit(str((1 + self.sizes // block_size).tolist())), "array<long>"
        )[F.col("list")]
        # Small enough to broadcast: one row per list, so at most ``max_lists`` rows.
        grid = query_df.groupBy("list").agg(
            F.ceil(F.count("*") / block_size).alias("blocks"), n_parts.alias("parts")
        )

        def salt(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
            salted = df.join(F.broadcast(grid), "list").withColumn(
                salt_col, F.pmod(F.xxhash64("id"), F.col(salt_col))
            )
            salted = salted.withColumn(
                replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
            )
            return salted.select("list", "blocks", "parts", "id", "vector").toDF(
                "list", "block", "part", "id", "vector"
            )

        def rank_block(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            return _top_k(queries, vectors, k)

        vector_df = self.postings.select(
            "id", "vector", F.explode("lists").alias("list")
        )
        keys = ("list", "block", "part")
        cogrouped = (
            salt(query_df, "blocks", "parts")
            .groupBy(*keys)
            .cogroup(salt(vector_df, "parts", "blocks").groupBy(*keys))
        )
        return _merge_rankings(
            cogrouped.applyInArrow(rank_block, _RANKINGS_SCHEMA),
            k,
            self.layout.replicas,
        )


def build_index(
    vectors: DataFrame, config: IndexConfig = IndexConfig()
) -> VectorIndex | None:
    """Build an index over the valid vectors, or return None if there are none."""
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(F.size("vector").alias("dimension")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "dimension").first()
    if most_common is None:
        return None
    members, distinct_df = map(
        stored, _deduplicate_vectors(valid_df, most_common.dimension)
    )
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    n_vectors, max_norm = distinct_df.agg(
        F.count("*"), F.sqrt(F.max(squared_norm))
    ).first()
    sample = _augment_index_vectors(
        _to_matrix(_sample(distinct_df, config.sample_size)["vector"]), max_norm
    )
    graph = build_graph(
        sample, min(-(-n_vectors // config.list_size), config.max_lists, len(sample))
    )

    def select_lists(batch: np.ndarray) -> list[np.ndarray]:
        return graph.assign(
            _augment_index_vectors(batch, max_norm),
            config.replicas,
            config.replica_ratio,
        )

    postings = stored(
        distinct_df.withColumn("lists", _assign_posting_lists(select_lists))
    )
    sizes, primary_sizes = np.zeros((2, len(graph.centroids)), np.int64)
    entries = postings.select(F.posexplode("lists").alias("place", "list"))
    for list_id, size, primary_size in (
        entries.groupBy("list")
        .agg(F.count("*"), F.count_if(F.col("place") == 0))
        .collect()
    ):
        sizes[list_id], primary_sizes[list_id] = size, primary_size
    return VectorIndex(members, postings, graph, sizes, primary_sizes, config)


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 0.97,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Build an index, calibrate it to ``recall`` and search it. See ``VectorIndex.search`` for the output schema."""
    index = build_index(vectors, config)
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    return index.search(queries, k, index.calibrate(queries, k, recall))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _deduplicate_vectors(
    valid_df: DataFrame, dimension: int
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from ``vec_id`` to canonical ``id``, and the distinct vectors keyed by that ``id``."""
    df = (
        valid_df.filter(F.size("vector") == dimension)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    df = df.withColumn("digest", F.unhex(F.sha2(F.to_json("vector"), 256)))
    distinct_df = df.groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.first("vector").alias("vector")
    )
    members = lookup_join(df.drop("vector"), distinct_df.drop("vector"), "digest")
    return members.select("vec_id", "id"), distinct_df.drop("digest")


def _sample(distinct_df: DataFrame, size: int) -> pa.Table:
    """Collect a deterministic sample of up to ``size`` rows. Only ids pass through the single-task limit."""
    sampled_ids = distinct_df.select("id").orderBy(F.xxhash64("id"), "id").limit(size)
    return distinct_df.join(F.broadcast(sampled_ids), "id").toArrow().sort_by("id")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)


def _augment_index_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return l2_normalise(
        np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))])
    )


def _augment_query_vectors(vectors: np.ndarray) -> np.ndarray:
    return l2_normalise(np.column_stack([vectors, np.zeros(len(vectors))]))


def _assign_posting_lists(
    select_lists: Callable[[np.ndarray], list[np.ndarray]],
) -> Column:
    @F.arrow_udf("array<int>")
    def posting_lists(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + _BATCH_ROWS]
            for start in range(0, len(vectors), _BATCH_ROWS)
        )
        return to_list_array(
            [
                list_ids
                for batch in batches
                for list_ids in select_lists(_to_matrix(batch))
            ],
            np.int32,
        )

    return posting_lists("vector")


def _top_k(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` vectors by inner product for each query."""
    if not len(queries) or not len(vectors):
        return _build_rankings_table(queries["id"][:0], [], [])
    ids = vectors["id"].to_numpy()
    query_mat = _to_matrix(queries["vector"])
    vector_mat = _to_matrix(vectors["vector"])
    products = query_mat @ vector_mat.T
    # Matrix multiplication rounds differently across blocks, so use it only to select candidates, with a tolerance
    # for that error. Final scores are summed left to right so that a pair gets the same score in every block.
    tolerance = (
        1e-12
        * np.linalg.norm(query_mat, axis=1)
        * np.linalg.norm(vector_mat, axis=1).max()
    )
    kth = max(len(ids) - k, 0)
    thresholds = np.partition(products, kth, axis=1)[:, kth] - tolerance
    top_ids, top_scores = [], []
    for query, is_candidate in zip(query_mat, products >= thresholds[:, None]):
        scores = np.cumsum(vector_mat[is_candidate] * query, axis=1)[:, -1] + 0.0
        candidate_ids = ids[is_candidate]
        order = np.lexsort((candidate_ids, -scores))[:k]
        top_ids.append(candidate_ids[order])
        top_scores.append(scores[order])
    return _build_rankings_table(queries["id"], top_ids, top_scores)


def _build_rankings_table(
    query_ids: pa.ChunkedArray, ids: list[np.ndarray], scores: list[np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "query": query_ids,
            "ids": to_list_array(ids, np.int64),
            "scores": to_list_array(scores, float),
        }
    )


def _exact_top_k(queries: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` vectors for a small set of queries, using a batched brute-force scan."""

    def rank_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k(queries, pa.table(batch), k).to_batches()

    return _merge_rankings(
        vectors.select("id", "vector").mapInArrow(rank_batches, _RANKINGS_SCHEMA),
        k,
        replicas=1,
    )


def _merge_rankings(rankings: DataFrame, k: int, replicas: int) -> DataFrame:
    """Merge each query's partial rankings into its top ``k``. A vector may appear in up to ``replicas`` rankings.

    Only the ``k * replicas`` rankings with the highest top scores can contribute, so the rest are pruned first.
    """
    top_rankings = top_per_key(
        rankings, ["query"], [F.col("scores")[0].desc(), F.col("ids")[0]], k * replicas
    )
    entries = F.zip_with(
        "scores",
        "ids",
        lambda score, vec_id: F.struct((-score).alias("loss"), vec_id.alias("id")),
    )
    sorted_entries = F.slice(
        F.sort_array(F.flatten(F.collect_list(entries))), 1, k * replicas
    )
    merged = top_rankings.groupBy("query").agg(
        F.slice(F.array_distinct(sorted_entries), 1, k).alias("best")
    )
    return merged.select("query", F.inline("best")).select(
        "query", "id", (-F.col("loss")).alias("score")
    )
