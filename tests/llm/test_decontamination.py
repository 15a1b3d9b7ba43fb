"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import pytest

from runaudit.llm import decontamination, queries
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_random_texts,
    generate_unique_text,
    sort_rows,
)


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_reference_overlap(rows, items, window):
    """Yield each document's ID, word count, matched word positions and matched benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(item_ids)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def compute_spark_overlap(spark, docs_df, items, window):
    overlap_df = decontamination.find_overlap(
        docs_df, spark.createDataFrame(items, "item_id long, text string"), window
    )
    for row in overlap_df.withColumn("n_words", decontamination.word_count()).collect():
        matched_positions = [
            position for start, end in row.spans for position in range(start, end)
        ]
        assert row.n_hit == len(matched_positions) and row.seeds == "extra"
        yield row.doc_id, row.n_words, matched_positions, row.item_ids


@pytest.mark.parametrize("window", [1, 4, 10])
def test_overlap_matches_reference_with_many_tied_hashes(
    spark, docs_of, window, side_by_side
):
    def check(window):
        rows = [
            *generate_random_texts(["a", "A,", "b"], 200, 60, " "),
            (500, "a " * 3000),
            *EDGE_CASE_ROWS,
        ]
        items = [
            item
            for item in generate_random_texts(["a", "b"], 16, 16, " ")
            if len(item[1]) > 10
        ] + [(20, "a " * 40)]
        assert sort_rows(
            compute_spark_overlap(spark, docs_of(rows), items, window)
        ) == sort_rows(compute_reference_overlap(rows, items, window))

    side_by_side(check)


def test_handles_short_malformed_and_case_sensitive_benchmark_items(spark, docs_of):
    passage = generate_unique_text("item", 30).split()
    items = [(length, generate_unique_text(length, length)) for length in range(1, 13)]
    items += [(20, None), (21, "?!"), (None, "no id"), (22, "ÉTÉ"), (23, "ΟΣ Α")]
    items += [(24, " ".join(passage)), (24, "twice")]
    texts = [
        f"{generate_unique_text(99, length)}_{generate_unique_text(length, length).title()}-end"
        for length in range(1, 13)
    ]
    texts += [
        " ".join(passage[start : start + length])
        for start in range(21)
        for length in (9, 10)
    ]
    texts += [
        "été",
        "ÉtÉ",
        "ΟΣ.Α",
        f"{generate_unique_text(98, 50_000)} {' '.join(passage)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert sort_rows(
        compute_spark_overlap(spark, docs_of(rows), items, 10)
    ) == sort_rows(compute_reference_overlap(rows, items, 10))


def test_empty_benchmark_produces_no_matches(spark, docs_of):
    assert list(
        compute_spark_overlap(
            spark, docs_of([(1, generate_unique_text(1, 20))]), [], 10
        )
    ) == [(1, 20, [], [])]


def test_query_matches_reference_overlap(spark, sample_dir, sample_rows):
    rows = sample_rows("documents", "doc_id", "text")
    items = sample_rows("benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in compute_reference_overlap(
            rows, items, 10
        )
    ]
    assert sort_rows(
        queries.find_benchmark_overlap(spark, sample_dir).collect()
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)
