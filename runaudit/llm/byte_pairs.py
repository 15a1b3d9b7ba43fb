"""Byte-level BPE, with the merges implemented as Spark higher-order functions.

Each task groups its texts into blocks and deduplicates the words in each block. Spark folds the ranked
merges over the bytes of every distinct word and reassembles the documents from the results. A frequent word
is therefore encoded once per block, and no shuffle is needed.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm.frames import select_corpus_columns, bind_once
from runaudit.llm.hashing import slice_batches
from runaudit.llm.pretokenizer import Pretokenizer

# Thresholds for flushing a block: text bytes, document count, and bytes of words deduplicated per slice.
BLOCK_BYTES = 32 << 20
BLOCK_DOCUMENTS = 200_000
BLOCK_WORD_BYTES = 12 << 20
# The fold is quadratic in word length, so longer words are merged with a heap instead.
MAX_FOLD_WORD_BYTES = 500
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

# During merging, each piece is an integer with three bit fields: the rank of its merge with the next piece,
# its position in the word, and its token id. The minimum is the lowest-ranked merge, with ties going to the leftmost.
_FIELD_BITS = 21
_NO_RANK = _FIELD = (1 << _FIELD_BITS) - 1
_UNMERGEABLE = _NO_RANK << 2 * _FIELD_BITS

Ranks = Mapping[bytes, int]
_Result = TypeVar("_Result")


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Read a file of base64 tokens and their ranks from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each input row. Null or empty text produces no tokens.

    Text is never truncated, and merges of equal rank are applied left to right. Null ids and duplicate rows
    are encoded normally, other columns are ignored, and empty input produces no rows.

    Each match of ``pretokenizer.SPLIT_PATTERN`` is encoded independently. There are no special tokens. Unless the
    session sets an Arrow batch size, this lowers it so that a task needs little memory beyond its block.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NO_RANK
    ):
        raise ValueError(
            f"A vocabulary needs a token for every byte, and ranks below {_NO_RANK}"
        )
    if any(
        _merge_with_heap(token, ranks) != [rank]
        for token, rank in ranks.items()
        if token
    ):
        raise ValueError(
            "Every token of a vocabulary must result from merging its own bytes"
        )
    conf = docs.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, None) or _BATCH_SIZE)

    def assemble_documents(tokens_by_word: Column) -> Column:
        def assemble_document(doc_id: Column, words: Column) -> Column:
            return F.struct(
                doc_id.alias("doc_id"),
                F.transform(words, lambda word_index: tokens_by_word[word_index]).alias(
                    "words"
                ),
            )

        return F.zip_with("doc_ids", "texts", assemble_document)

    rank_maps, mask = _build_rank_maps(docs.sparkSession, ranks)
    encoded_words = bind_once(
        rank_maps,
        lambda bound_maps: F.transform(
            "words", lambda word: _merge_with_fold(word, bound_maps, mask)
        ),
    )
    blocks = (
        select_corpus_columns(docs)
        .drop("version")
        .mapInArrow(lambda batches: _iter_blocks(batches, ranks), _Block.SCHEMA)
    )
    return blocks.select(F.inline(bind_once(encoded_words, assemble_documents))).select(
        "doc_id", F.flatten("words").alias("token_ids")
    )


def decode(
    token_ids: Column, ranks: Ranks, spark: SparkSession | None = None
) -> Column:
    """Decode token ids to bytes, skipping null and unknown ids. A null array decodes to null.

    The returned column is only valid in the ``spark`` session, which defaults to the active one.
    """
    return _concat_pieces(
        token_ids, {rank: piece for piece, rank in ranks.items()}, spark
    )


def packed(
    token_ids: Column, ranks: Ranks, spark: SparkSession | None = None
) -> Column:
    """Pack token ids as little-endian 32-bit integers for a training loader. Otherwise behaves like ``decode``."""
    return _concat_pieces(
        token_ids, {rank: rank.to_bytes(4, "little") for rank in ranks.values()}, spark
    )


def _concat_pieces(
    token_ids: Column, pieces: Mapping[int, bytes], spark: SparkSession | None
) -> Column:
    """Concatenate the pieces for the given ids. Only strings can be joined in linear time; the casts are lossless."""
    pieces_by_id = pa.array(
        [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)], pa.binary()
    )
    lookup = _session_constant(
        spark or SparkSession.active(), pieces_by_id, "array<string>"
    )
    return F.array_join(
        F.transform(token_ids, lambda token_id: F.get(lookup, token_id.cast("int"))), ""
    ).cast("binary")


def _release_arrow_memory(result: _Result) -> _Result:
    """Release unused Arrow memory, which the worker would otherwise retain, and return ``result``."""
    pa.default_memory_pool().release_unused()
    return result


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    pretokenizer = Pretokenizer(ranks)
    block = _Block()
    for batch in slice_batches(batches):
        block.add(batch["doc_id"].to_pylist(), *pretokenizer.split(batch["text"]))
        if block.is_full():
            yield _release_arrow_memory(block.drain(ranks))
    if block.doc_ids:
        yield _release_arrow_memory(block.drain(ranks))


class _Block:
    """Buffers documents into one dictionary-encoded row: the distinct words, and each text as word indices."""

    SCHEMA = "words array<array<int>>, doc_ids array<long>, texts array<array<int>>"

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.words: list[pa.DictionaryArray] = []
        self.bytes = self.word_bytes = 0

    def add(
        self, doc_ids: list[int | None], words: pa.Array, lengths: np.ndarray
    ) -> None:
        self.doc_ids += doc_ids
        self.lengths += lengths.tolist()
        self.words.append(words.dictionary_encode())
        self.bytes += words.total_values_length
        self.word_bytes += self.words[-1].dictionary.total_values_length

    def is_full(self) -> bool:
        return (
            self.bytes >= BLOCK_BYTES
            or len(self.doc_ids) >= BLOCK_DOCUMENTS
            or self.word_bytes >= BLOCK_WORD_BYTES
        )

    def drain(self, ranks: Ranks) -> pa.RecordBatch:
        """Return the buffered documents as a single-row batch and clear the block."""
        unified_words = pa.concat_arrays(
            [chunk.dictionary for chunk in self.words]
        ).dictionary_encode()
        word_indices = np.empty(sum(self.lengths), np.int32)
        output_offset = 0
        dictionary_offset = 0
        # Reindex and release chunks one at a time to avoid holding two copies of the block in memory.
        while self.words:
            chunk = _release_arrow_memory(self.words.pop(0))
            word_indices[output_offset : output_offset + len(chunk)] = (
                unified_words.indices[dictionary_offset:].take(chunk.indices)
            )
            output_offset = output_offset + len(chunk)
            dictionary_offset = dictionary_offset + len(chunk.dictionary)
        columns = {
            "words": _initial_token_ids(unified_words.dictionary, ranks),
            "doc_ids": pa.array(self.doc_ids, pa.int64()),
            "texts": _to_list_array(word_indices, self.lengths),
        }
        self._clear()
        return pa.record_batch(
            {
                name: _to_list_array(items, [len(items)])
                for name, items in columns.items()
            }
        )


def _to_list_array(
    items: pa.Array | np.ndarray, lengths: Iterable[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum(np.append(0, lengths), dtype=np.int32), items
    )


def _initial_token_ids(words: pa.Array, ranks: Ranks) -> pa.ListArray:
    """Return each word's byte-level token ids, or its fully merged ids if it is too long for the fold."""
    lengths = pc.binary_length(words).to_numpy()
    byte_to_id = pa.array([ranks[bytes([byte])] for byte in range(256)], pa.int32())
    byte_ids = _to_list_array(
        byte_to_id.take(
            np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        ),
        lengths,
    )
    long_word_indices = np.flatnonzero(lengths > MAX_FOLD_WORD_BYTES)
    if not len(long_word_indices):
        return byte_ids
    merged_ids = pa.array(
        [
            _merge_with_heap(word, ranks)
            for word in words.take(long_word_indices).to_pylist()
        ],
        byte_ids.type,
    )
    take_indices = np.arange(len(words))
    take_indices[long_word_indices] = len(words) + np.arange(len(long_word_indices))
    return pa.concat_arrays([byte_ids, merged_ids]).take(take_indices)


def _session_constant(spark: SparkSession, items: pa.Array, data_type: str) -> Column:
    """Store a large constant array in a session variable named by its content hash, and return it as a column.

    A literal would be inlined in the description of every plan that uses it, and the driver retains those.
    """
    batch = pa.record_batch({"items": _to_list_array(items, [len(items)])})
    name = f"system.session.vocabulary_{hashlib.sha256(batch.serialize()).hexdigest()[:32]}"
    try:
        spark.sql(f"DECLARE VARIABLE {name} {data_type}")
    except AnalysisException as exc:
        # Don't replace the variable: it would be briefly null, and another thread could read it in that state.
        if exc.getCondition() != "VARIABLE_ALREADY_EXISTS":
            raise
    source = spark.createDataFrame(pa.Table.from_batches([batch]))
    spark.sql(
        f"SET VARIABLE {name} = (SELECT CAST(items AS {data_type}) FROM {{source}})",
        source=source,
    )
    return F.col(name)


def _build_rank_maps(spark: SparkSession, ranks: Ranks) -> tuple[Column, int]:
    """Return a hash table of merge ranks by token id pair, as an array of maps, and the mask for its bucket index.

    Spark map lookups are linear scans, so the pairs are hashed into many small maps. The left id alone is the
    map key, because the bucket and the left id together determine the right id.
    """
    mask = (1 << max(ranks.values()).bit_length()) - 1
    buckets: list[list[int]] = [[] for _ in range(mask + 1)]
    for token, rank in ranks.items():
        for split_index in range(1, len(token)):
            left = ranks.get(token[:split_index])
            right = ranks.get(token[split_index:])
            if left is not None and right is not None:
                buckets[(left << 7 ^ left ^ right) & mask].append(
                    rank << _FIELD_BITS | left
                )
    offsets = np.cumsum([0, *map(len, buckets)], dtype=np.int32)
    entries = np.array([entry for bucket in buckets for entry in bucket], np.int64)
    rank_maps = pa.MapArray.from_arrays(
        offsets, entries & _FIELD, entries >> _FIELD_BITS
    )
    return _session_constant(spark, rank_maps, "array<map<long, long>>"), mask


def _extract_token_id(piece: Column) -> Column:
    return piece.bitwiseAND(_FIELD)


def _merge_with_fold(word: Column, rank_maps: Column, mask: int) -> Column:
    """Return a word's token ids by merging its byte-level ids pairwise in rank order."""

    def pack_piece(position_bits: Column, left: Column, right: Column) -> Column:
        rank = rank_maps[
            F.shiftleft(left, 7).bitwiseXOR(left).bitwiseXOR(right).bitwiseAND(mask)
        ][left]
        return (
            F.shiftleft(F.coalesce(rank, F.lit(_NO_RANK)), 2 * _FIELD_BITS)
            .bitwiseOR(position_bits)
            .bitwiseOR(left)
        )

    def init_piece(token_id: Column, index: Column) -> Column:
        position_bits = F.shiftleft(index, _FIELD_BITS)
        return bind_once(
            token_id.cast("long"),
            lambda left: pack_piece(position_bits, left, F.get(word, index + 1)),
        )

    def apply_merge(
        pieces: Column, best_piece: Column, next_index: Column, prev_piece: Column
    ) -> Column:
        """Merge ``best_piece`` with the piece at ``next_index``, then re-rank the result and ``prev_piece``."""
        merged_id = F.shiftright(best_piece, 2 * _FIELD_BITS)

        def update_piece(piece: Column) -> Column:
            position_bits = piece.bitwiseAND(_FIELD << _FIELD_BITS)
            merged_piece = F.when(
                piece == best_piece,
                pack_piece(
                    position_bits,
                    merged_id,
                    _extract_token_id(F.get(pieces, next_index + 1)),
                ),
            )
            return merged_piece.when(
                piece == prev_piece,
                pack_piece(position_bits, _extract_token_id(piece), merged_id),
            ).otherwise(piece)

        return F.transform(F.array_remove(pieces, pieces[next_index]), update_piece)

    def try_merge(pieces: Column, best_piece: Column) -> Column:
        def merge_at(next_index: Column) -> Column:
            return bind_once(
                F.get(pieces, next_index - 2),
                lambda prev_piece: apply_merge(
                    pieces, best_piece, next_index, prev_piece
                ),
            )

        return F.when(
            best_piece < _UNMERGEABLE,
            bind_once(F.array_position(pieces, best_piece).cast("int"), merge_at),
        )

    def merge_best_pair(pieces: Column, _: Column) -> Column:
        return bind_once(
            F.array_min(pieces),
            lambda best_piece: try_merge(pieces, best_piece).otherwise(pieces),
        )

    def unpack_token_ids(pieces: Column) -> Column:
        return F.transform(pieces, lambda piece: _extract_token_id(piece).cast("int"))

    merged_ids = F.aggregate(
        word, F.transform(word, init_piece), merge_best_pair, unpack_token_ids
    )
    return F.when(F.size(word).between(2, MAX_FOLD_WORD_BYTES), merged_ids).otherwise(
        word
    )


def _merge_with_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Apply the same merges as ``_merge_with_fold`` in ``O(n log n)`` time."""
    next_start = list(range(1, len(word) + 2))
    prev_start = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        middle = next_start[start]
        if (
            middle < len(word)
            and (rank := ranks.get(word[start : next_start[middle]])) is not None
        ):
            heapq.heappush(heap, (rank, start, middle, next_start[middle]))

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_start[start] == middle and next_start[middle] == end:
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            push_candidate(start)
            if start > 0:
                push_candidate(prev_start[start])
    return [
        ranks[word[start : next_start[start]]]
        for start in range(len(word))
        if next_start[start]
    ]
