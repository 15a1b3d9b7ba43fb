"""Vectorised word splitting and hashing for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
# An odd number, so that it has an inverse modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of several texts, which lie one after another in ``data`` with a line feed around each."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each slice holds about ``SLICE_BYTES`` of text, which bounds memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        firsts = np.flatnonzero(
            differs_from_previous((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        )
        for first, last in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, last - first)


def split_words(
    texts: pa.Array, normalise: Callable[[bytes], bytes] = bytes.lower
) -> Words:
    """Split at ASCII white space and hash each word. By default only A-Z are lower-cased first."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.concatenate([[0], np.flatnonzero(blank[1:] != blank[:-1]) + 1])
    gaps_and_words = pa.Array.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, *map(pa.py_buffer, (edges, data))]
    )
    coded = gaps_and_words.take(np.arange(1, len(edges) - 1, 2)).dictionary_encode()
    vocabulary = map(
        xxhash.xxh3_64_intdigest, map(normalise, coded.dictionary.to_pylist())
    )
    hashes = np.fromiter(vocabulary, np.uint64)[coded.indices.to_numpy()]
    text_starts = np.cumsum([1, *(len(item) + 1 for item in encoded)])
    return Words(data, text_starts, edges[1::2].copy(), edges[2::2].copy(), hashes)


def sequence_hashes(
    hashes: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> np.ndarray:
    """One hash for each stretch ``hashes[first:last]``, at a cost that does not depend on its length."""
    powers = np.cumprod(np.full(len(hashes), HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(HASH_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (sums[lasts] - sums[firsts]) * inverses[firsts]


def concat_ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after another."""
    return np.repeat(firsts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; several times faster than ``numpy.unique`` on hashes."""
    ordered = np.sort(values)
    return ordered[differs_from_previous(ordered)]


def to_list_array(lists: list[np.ndarray], dtype: type) -> pa.ListArray:
    """An Arrow list column from one array per row."""
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *lists], dtype=dtype)
    )
