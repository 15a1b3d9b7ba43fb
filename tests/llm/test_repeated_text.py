"""Tests for line deduplication against a sequential reference, and for removal of injected duplicate passages."""

import re
import unicodedata

from pyspark.sql import functions as F

from runaudit.llm import queries
from runaudit.llm.repeated_text import RepeatConfig, remove_repeats
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_random_texts,
    generate_unique_text,
    sort_rows,
)


def remove_spans(text, spans):
    removed_offsets = {offset for start, end in spans for offset in range(start, end)}
    return "".join(
        character
        for offset, character in enumerate(text)
        if offset not in removed_offsets
    )


def extract_word_ngrams(text, n):
    words = text.split()
    return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}


def test_line_deduplication_matches_sequential_reference(docs_of):
    rows = generate_random_texts(
        ["a ", "A\t", "é ", "É  ", "ﬁ ", "FI ", "😀 ", "\n", "\r\n"], 300, 30
    )
    seen, expected = set(), []
    for doc_id, text in rows:
        deduplicated_text = ""
        for line in re.findall(r"[^\n]*\n?", text):
            key = tuple(unicodedata.normalize("NFKC", line).casefold().split())
            deduplicated_text += "" if len(key) >= 3 and key in seen else line
            seen.add(key)
        expected.append((doc_id, deduplicated_text))

    actual = remove_repeats(
        docs_of([*rows[::-1], *EDGE_CASE_ROWS]),
        RepeatConfig(min_words=3, passage_words=None),
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(
        [*expected, *EDGE_CASE_ROWS]
    )
    originals = dict(rows)
    assert all(
        remove_spans(originals[row.doc_id], row.removed) == row.text
        for row in actual
        if row.doc_id in originals
    )
    assert {row.cut for row in actual} == {"extra"}


def test_paragraph_deduplication_respects_custom_rank(docs_of):
    docs_df = docs_of(
        [(1, "x\n\nb c\nd\n \ny"), (2, "b\nc d"), (3, "b c\nd\nz"), (None, "b c d")]
    )
    result_df = remove_repeats(
        docs_df, RepeatConfig(paragraphs=True, min_words=2), rank=-F.col("doc_id")
    )
    assert sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.removed)))
        for row in result_df.collect()
    ) == [
        (1, "x\n\n \ny", [(3, 9)]),
        (2, "b\nc d", []),
        (3, "b c\nd\nz", []),
        (None, "", [(0, 5)]),
    ]


def test_inline_duplicate_passage_is_kept_only_in_first_document(docs_of):
    passages = {
        doc_id: generate_unique_text(f"passage {doc_id % 20}", 50 + doc_id % 20)
        for doc_id in range(80)
    }
    texts = {
        n: f"{generate_unique_text(n, n)} {passage} {generate_unique_text(n + 500, 30)}"
        for n, passage in passages.items()
    }
    clean_texts = {100: generate_unique_text(100, 60_000), 101: "ha " * 500}
    docs_df = docs_of([*texts.items(), *clean_texts.items(), (0, texts[0])])
    results_by_id = {row.doc_id: row for row in remove_repeats(docs_df).collect()}

    assert all(
        results_by_id[doc_id].removed == [] for doc_id in [*range(20), *clean_texts]
    )
    for doc_id in range(20, 80):
        ((start, end),) = results_by_id[doc_id].removed
        prefix, suffix = passages[doc_id].split(texts[doc_id][start:end])
        assert (
            max(len(prefix.split()), len(suffix.split()))
            < RepeatConfig().passage_margin
        )


def test_query_removes_50_grams_seen_in_earlier_documents(
    spark, sample_dir, sample_rows
):
    results_by_id = {
        row.doc_id: row
        for row in queries.remove_repeated_text(spark, sample_dir).collect()
    }
    seen_ngrams = set()
    for doc_id, text in sorted(sample_rows("documents", "doc_id", "text")):
        row, doc_ngrams = results_by_id[doc_id], extract_word_ngrams(text, 50)
        assert (row.text, row.n_removed_chars) == (
            remove_spans(text, row.removed),
            len(text) - len(row.text),
        )
        assert not seen_ngrams & doc_ngrams & extract_word_ngrams(row.text, 50)
        seen_ngrams |= doc_ngrams
    assert any(row.removed for row in results_by_id.values())
