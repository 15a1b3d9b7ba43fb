"""Task-local operations on a block of the document-by-shingle incidence matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from runaudit.llm.hashing import distinct, concat_ranges, sequence_hashes, split_words

# Use dense multiplication for columns that contribute to more than this fraction of the output cells.
_DENSITY_THRESHOLD = 1 / 256
_CHUNK_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than ``shingle_size`` is one shingle."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_size + 1, 1)
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    hashes = sequence_hashes(
        words.hashes,
        starts,
        starts + np.repeat(np.minimum(word_counts, shingle_size), shingle_counts),
    )
    return [
        distinct(text_hashes)
        for text_hashes in np.split(hashes, np.cumsum(shingle_counts)[:-1])
    ]


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every left and right shingle set as a product of two sparse row blocks."""
    columns, codes = np.unique(np.concatenate(left + right), return_inverse=True)
    left_codes, right_codes = np.split(codes, [sum(map(len, left))])
    left_block = _ColumnMajorBlock(left, left_codes, len(columns))
    right_block = _ColumnMajorBlock(right, right_codes, len(columns))
    num_cells = len(left) * len(right)
    pair_counts = left_block.lengths * right_block.lengths
    counts = np.zeros((len(left), len(right)), np.int64)

    dense_columns = np.flatnonzero(pair_counts > num_cells * _DENSITY_THRESHOLD)
    for chunk in np.array_split(
        dense_columns, 1 + len(dense_columns) * max(counts.shape) // _CHUNK_CELLS
    ):
        counts += (left_block.dense(chunk) @ right_block.dense(chunk).T).astype(
            np.int64
        )

    sparse_columns = np.flatnonzero(
        (pair_counts > 0) & (pair_counts <= num_cells * _DENSITY_THRESHOLD)
    )
    for chunk in np.split(
        sparse_columns,
        np.flatnonzero(np.diff(np.cumsum(pair_counts[sparse_columns]) // _CHUNK_CELLS)),
    ):
        entry_columns = np.repeat(chunk, left_block.lengths[chunk])
        flat_indices = np.repeat(
            left_block.rows(chunk), right_block.lengths[entry_columns]
        ) * len(right) + right_block.rows(entry_columns)
        counts += np.bincount(flat_indices, minlength=num_cells).reshape(counts.shape)
    return counts


def local_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the undirected edges (``src``, ``dst``)."""
    roots = np.arange(num_nodes)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots


class _ColumnMajorBlock:
    """A block of rows stored in compressed sparse column (CSC) layout."""

    def __init__(
        self, sets: list[np.ndarray], column_indices: np.ndarray, num_columns: int
    ) -> None:
        self.height = len(sets)
        self.lengths = np.bincount(column_indices, minlength=num_columns)
        self._firsts = np.cumsum(self.lengths) - self.lengths
        self._rows = np.repeat(
            np.arange(len(sets)), [len(shingles) for shingles in sets]
        )[np.argsort(column_indices)]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._firsts[columns], self.lengths[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows(columns),
            np.repeat(np.arange(len(columns)), self.lengths[columns]),
        ] = 1
        return matrix
