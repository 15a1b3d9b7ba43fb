"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from runaudit.llm import jaccard, queries
from runaudit.llm.components import connected_components
from runaudit.llm.jaccard import SimilarityConfig
from runaudit.session import staging
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_random_texts,
    generate_unique_text,
    sort_rows,
)


def build_shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def meets_jaccard_threshold(left, right, threshold_percent):
    return bool(left) and 100 * len(left & right) >= threshold_percent * (
        len(left) + len(right) - len(left & right)
    )


def compute_reference_components(rows, similarity):
    shingle_sets = [build_shingles(text, similarity.words) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], similarity.percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return [
        (row[0], len(shingles), min(member_ids[label], default=None))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(20)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Build a corpus with a large near-threshold cluster, small clusters, a long chain, short texts and edge cases."""
    texts = [
        apply_random_edits(generate_unique_text("crowd", 120), seed % 9, seed)
        for seed in range(260)
    ]
    texts += [
        apply_random_edits(
            generate_unique_text(cluster, 30 + 9 * cluster), variant, variant
        )
        for cluster in range(25)
        for variant in range(cluster % 6)
    ]
    chain_words = generate_unique_text("chain", 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 4)]
    texts += [
        text
        for _, text in generate_random_texts(
            ["a", "A", "b", "É", "é", "\xa0", "\x0b"], 150, 9, " "
        )
    ]
    texts += [
        generate_unique_text("long", 30_000),
        apply_random_edits(generate_unique_text("long", 30_000), 50, 0),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80, tile_rows=40),
        SimilarityConfig(1, 50, tile_rows=25),
        SimilarityConfig(2, 100),
    ],
    ids=str,
)
def test_components_match_reference(docs_of, rows, similarity, side_by_side):
    def check(similarity):
        actual = jaccard.find_components(docs_of(rows), similarity).collect()
        assert sort_rows(actual) == sort_rows(
            compute_reference_components(rows, similarity)
        )

    side_by_side(check)


def test_links_returns_all_similar_pairs_of_distinct_shingle_sets(docs_of, rows):
    rows = [row for row in rows if row not in EDGE_CASE_ROWS and row[0] is not None]
    canonical_ids = {build_shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    expected = [
        (
            *sorted([canonical_ids[left], canonical_ids[right]]),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(canonical_ids, 2)
        if meets_jaccard_threshold(left, right, 85)
    ]
    membership_df, pairs_df = jaccard.links(
        docs_of(rows), SimilarityConfig(3, 85, tile_rows=40)
    )
    assert sort_rows(pairs_df.collect()) == sort_rows(expected)
    assert dict(membership_df.collect()) == {
        doc_id: (
            canonical_ids[shingles] if (shingles := build_shingles(text, 3)) else doc_id
        )
        for doc_id, text in rows
    }


def test_deduplicate_keeps_one_row_per_component(docs_of):
    text = generate_unique_text(1, 200)
    duplicates = [
        (7, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, text.replace("a", "A")),
    ]
    docs_df = docs_of([*duplicates, (8, generate_unique_text(2, 9)), *EDGE_CASE_ROWS])
    deduplicated_df = jaccard.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        {
            (3, apply_random_edits(text, 1, 1)),
            (8, generate_unique_text(2, 9)),
            *EDGE_CASE_ROWS,
        }
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    with staging(spark) as stage:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), stage
            ).collect()
        )
    assert roots == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(201, 300), 999], 200),
    }


def test_query_matches_reference_components(spark, sample_dir, sample_rows):
    expected = compute_reference_components(
        sample_rows("documents", "doc_id", "text"), SimilarityConfig(3, 90)
    )
    assert sort_rows(
        queries.jaccard_components(spark, sample_dir).collect()
    ) == sort_rows(expected)
