"""Deduplicate lines, paragraphs and passages, keeping the earliest occurrence of each.

Each text is split into segments, which are normalised, hashed and grouped by digest across the corpus.
Line or paragraph matching alone would miss a passage pasted into the middle of one, so word shingles are
also used as segments. Shingles are selected by winnowing, which depends only on content, so all copies of a
passage select the same ones.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.llm import frames
from runaudit.llm.frames import (
    DOCUMENT_KEY,
    join_annotations,
    stored,
    unique_column_name,
)
from runaudit.llm.hashing import (
    Words,
    differs_from_previous,
    concat_ranges,
    sequence_hashes,
    slice_batches,
    split_words,
)
from runaudit.operators.relational import lookup_join
from runaudit.session import staging

SPANS_DDL = "array<struct<start: int, end: int>>"
# Segment digests with their start and end byte offsets within a batch of texts.
_HashedSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for duplicate text detection.

    A line (or a block delimited by blank lines, if ``paragraphs`` is set) must have at least ``min_words`` words.
    Shorter ones repeat by chance or are boilerplate, which ``line_index`` removes. Any repeated sequence of
    ``passage_words`` words is also detected at any position and removed, leaving fewer than ``passage_margin``
    words at either end. Set ``passage_words=None`` to disable passage matching.
    """

    paragraphs: bool = False
    min_words: int = 20
    passage_words: int | None = 50
    passage_margin: int = 16

    def __post_init__(self) -> None:
        if (
            self.passage_words is not None
            and not 1 <= self.passage_margin <= self.passage_words // 2
        ):
            raise ValueError(
                "passage_margin must lie between 1 and half of passage_words"
            )


def remove_repeats(
    docs: DataFrame, config: RepeatConfig = RepeatConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove duplicate segments from ``text`` and add their spans in the original text as ``removed``.

    Segments are compared word by word, ignoring case, whitespace and Unicode compatibility forms. The first
    occurrence is kept, ordered by ``rank`` (a number or timestamp, such as a crawl date), id and offset, nulls last.
    Spans are (start, end) in code points, end exclusive, sorted and disjoint. Null text stays null. Rows with the
    same id and text count as one document: they get the same result and are not deduplicated against each other.
    Text is never truncated, an existing ``removed`` column is overwritten, and empty input gives empty output.
    """
    with staging(docs.sparkSession) as stage:
        segments = stage(
            _extract_units(docs, config, F.lit(0) if rank is None else rank)
        )
        location = F.struct(F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, "start")
        first_location = F.min(F.struct("rank", location.alias("place")))[
            "place"
        ].alias("first")
        repeated_digests = (
            segments.groupBy("digest")
            .agg(first_location, F.count("*").alias("occurrences"))
            .filter("occurrences > 1")
        )
        duplicates = lookup_join(segments, repeated_digests, "digest", "inner").filter(
            ~location.eqNullSafe(F.col("first"))
        )
        spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        duplicate_spans = stored(
            duplicates.groupBy(*DOCUMENT_KEY).agg(spans.alias("removed"))
        )

    @F.arrow_udf(f"struct<text: string, removed: {SPANS_DDL}>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        result_type = pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
        return pa.array(
            [
                _remove_spans(text.as_py(), doc_spans.as_py() or [])
                for text, doc_spans in zip(texts, spans)
            ],
            result_type,
        )

    result_col = unique_column_name(docs, "cut")
    annotated = join_annotations(docs, duplicate_spans, sparse=False)
    cleaned = annotated.withColumn(
        result_col, remove_spans_udf.asNondeterministic()(frames.text(), "removed")
    )
    cleaned_text = F.when(F.col("text").isNotNull(), F.col(result_col)["text"])
    return cleaned.withColumns(
        {"text": cleaned_text, "removed": F.col(result_col)["removed"]}
    ).drop(result_col)


def _extract_units(docs: DataFrame, config: RepeatConfig, rank: Column) -> DataFrame:
    def hash_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], _normalise_word)
            hashed_spans = (
                [_find_blocks(words, config), _find_passages(words, config)]
                if config.passage_words
                else [_find_blocks(words, config)]
            )
            digests, starts, ends = map(np.concatenate, zip(*hashed_spans))
            row_indices = np.searchsorted(words.text_starts, starts, "right") - 1
            # Exclude the separator newline after each text, and skip UTF-8 continuation bytes to get code point offsets.
            offsets = np.stack(
                [
                    words.text_starts[row_indices],
                    starts,
                    np.minimum(ends, words.text_starts[row_indices + 1] - 1),
                ]
            )
            offsets -= np.searchsorted(
                np.flatnonzero(words.data & 0xC0 == 0x80), offsets
            )
            start, end = (offsets[1:] - offsets[0]).astype(np.int32)
            doc_columns = {
                name: batch[name].take(row_indices) for name in (*DOCUMENT_KEY, "rank")
            }
            yield pa.record_batch(
                doc_columns
                | {"digest": digests.view(np.int64), "start": start, "end": end}
            )

    ranked = frames.select_corpus_columns(
        docs, rank=F.coalesce(rank.cast("double"), F.lit(float("inf")))
    )
    return ranked.mapInArrow(
        hash_segments,
        "doc_id long, version long, rank double, digest long, start int, end int",
    )


def _normalise_word(word: bytes) -> bytes:
    return (
        word.lower()
        if word.isascii()
        else unicodedata.normalize("NFKC", word.decode()).casefold().encode()
    )


def _find_blocks(words: Words, config: RepeatConfig) -> _HashedSpans:
    """Return hashed spans of lines or paragraphs with at least ``min_words`` words, including indentation and trailing newline."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    line_indices = np.searchsorted(newlines, words.starts)
    is_block_start = np.append(
        np.diff(line_indices, prepend=0) > config.paragraphs, True
    )
    is_block_start[words.bounds] = True
    boundaries = np.flatnonzero(is_block_start)
    has_min_words = np.diff(boundaries) >= config.min_words
    starts = boundaries[:-1][has_min_words]
    ends = boundaries[1:][has_min_words]
    return (
        sequence_hashes(words.hashes, starts, ends),
        newlines[line_indices[starts] - 1] + 1,
        newlines[line_indices[ends - 1]] + 1,
    )


def _find_passages(words: Words, config: RepeatConfig) -> _HashedSpans:
    """Fingerprint each passage by winnowing: select the minimum-hash shingle among its ``passage_margin`` shingles."""
    shingle_size = config.passage_words - config.passage_margin + 1
    positions = np.arange(max(len(words.hashes) - shingle_size + 1, 0))
    hashes = sequence_hashes(words.hashes, positions, positions + shingle_size)
    window_min = hashes >> 32 << 32 | positions.view(np.uint64)
    window_size = 1
    while window_size < config.passage_margin:
        shift = min(window_size, config.passage_margin - window_size)
        window_min = np.minimum(window_min[:-shift], window_min[shift:])
        window_size = window_size + shift
    passage_starts = concat_ranges(
        words.bounds[:-1],
        np.maximum(np.diff(words.bounds) - config.passage_words + 1, 0),
    )
    selected = (window_min[passage_starts] & 0xFFFFFFFF).view(np.int64)
    selected = selected[differs_from_previous(selected)]

    # Merge identical overlapping shingles (e.g. "ha ha ha") into one occurrence. Invert the digest to distinguish it from a line's.
    is_span_start = differs_from_previous(hashes[selected]) | (
        np.diff(selected, prepend=0) >= shingle_size
    )
    first_shingles = selected[is_span_start]
    last_shingles = selected[np.roll(is_span_start, -1)]
    return (
        ~hashes[first_shingles],
        words.starts[first_shingles],
        words.ends[last_shingles + shingle_size - 1],
    )


def _remove_spans(text: str, spans: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """Remove the sorted ``spans``, merging overlapping or adjacent ones, and return the remaining text and merged spans."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    boundaries = [0, *(offset for span in merged for offset in span), len(text)]
    return (
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        merged,
    )
