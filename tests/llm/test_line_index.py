"""Test that the line index matches in-memory document frequency counts, regardless of batching."""

import hashlib
from collections import Counter

from runaudit.llm import queries
from runaudit.llm.line_index import LineIndex, remove_boilerplate
from tests.llm.texts import EDGE_CASE_ROWS, generate_random_texts, sort_rows


def compute_reference_cleaned_rows(rows, min_documents):
    """Yield each document's ID, cleaned text, original line count and dropped line indices."""

    def normalize_lines(text):
        return [line.strip() for line in (text or "").encode().lower().split(b"\n")]

    doc_frequencies = Counter(
        key for _, text in set(rows) for key in set(normalize_lines(text)) if key
    )
    for doc_id, text in rows:
        drop_mask = [
            doc_frequencies[key] >= min_documents for key in normalize_lines(text)
        ]
        cleaned_text = text and "\n".join(
            line for line, drop in zip(text.split("\n"), drop_mask) if not drop
        )
        yield doc_id, cleaned_text, len(drop_mask), [
            i for i, drop in enumerate(drop_mask) if drop
        ]


def collect_cleaned_rows(cleaned_df):
    return sort_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "dropped_lines").collect()
    )


def test_boilerplate_removal_matches_reference_on_edge_cases(docs_of):
    rows = [
        *generate_random_texts([*"aAbéÉ \t\r\x0b\xa0\n\n\n"], 300, 20),
        *EDGE_CASE_ROWS,
        *[(400, "copied row")] * 9,
    ]
    rows += [
        (401, "own line\n" * 9),
        (402, "".join(f"a\nline {i}\n" for i in range(40_000))),
    ]
    cleaned_df = remove_boilerplate(docs_of(rows), min_documents=5)
    assert collect_cleaned_rows(cleaned_df) == sort_rows(
        compute_reference_cleaned_rows(rows, 5)
    )
    assert cleaned_df.select("hash", "version").distinct().collect() == [
        ("extra", "extra")
    ]


def test_incremental_counts_are_correct_after_compactions_replays_and_crashes(
    spark, docs_of, tmp_path
):
    def open_index():
        return LineIndex(spark, str(tmp_path), min_documents=3, fanout=2)

    batches = [
        [
            (
                batch_id,
                f"footer\nonly {batch_id}\npair {batch_id // 2}\nevery other {batch_id % 2}",
            )
        ]
        for batch_id in range(5)
    ]
    (tmp_path / "run=0_0_0_4_crashed").mkdir()
    for batch_id, batch in enumerate(batches):
        open_index().add(docs_of(batch), batch_id)
        open_index().add(docs_of(batch), batch_id)

    assert [run[:3] for run in open_index().runs()] == [(0, 3, 2), (4, 4, 0)]
    assert len(open_index().superseded()) == 6
    # The footer is already known to be boilerplate, so the last batch records only its other three lines.
    assert (
        spark.read.parquet(f"{tmp_path}/run={open_index().runs()[-1].name}").count()
        == 3
    )
    rows = sum(batches, [])
    assert collect_cleaned_rows(open_index().clean(docs_of(rows))) == sort_rows(
        compute_reference_cleaned_rows(rows, 3)
    )


def test_merges_runs_without_shuffle(spark, docs_of, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    assert collect_cleaned_rows(index.clean(docs_of([(1, "a")]))) == [(1, "a", 1, [])]
    for batch_id in range(2):
        index.add(docs_of([(batch_id, "a")]), batch_id)
    with index.merged(index.runs()) as merged_df:
        assert [row.documents for row in merged_df.collect()] == [2]
        assert (
            "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()
        )


def test_query_matches_reference_cleaned_rows(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            n_lines,
            len(dropped_lines),
            hashlib.sha256(cleaned_text.encode()).hexdigest(),
        )
        for doc_id, cleaned_text, n_lines, dropped_lines in compute_reference_cleaned_rows(
            sample_rows("documents", "doc_id", "text"), 10
        )
    ]
    assert sort_rows(
        queries.remove_boilerplate_lines(spark, sample_dir).collect()
    ) == sort_rows(expected)
    assert any(row[2] for row in expected)
