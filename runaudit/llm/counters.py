"""A fixed-size counter array, aggregated over all rows of a DataFrame."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runaudit.llm.hashing import slice_batches

STRIPES = 64
_STRIPE_SCHEMA = "stripe int, counts binary"


def count_cells(
    texts: DataFrame,
    bucket_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each bucket index over a DataFrame with a ``text`` column.

    Each task computes partial counts, which are then merged by stripe on the executors. Only the
    ``num_buckets`` totals are collected to the driver, regardless of the input size.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_batches(batches):
            np.add.at(counts, bucket_fn(batch), 1)
        yield _pack_stripes(dict(enumerate(np.array_split(counts, STRIPES))))

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                sums[stripe] = sums.get(stripe, 0) + _unpack_counts(counts.as_py())
        yield _pack_stripes(sums)

    totals = np.zeros(num_buckets, np.int64)
    stripes = np.array_split(totals, STRIPES)
    for row in (
        texts.mapInArrow(count_partition, _STRIPE_SCHEMA)
        .repartition("stripe")
        .mapInArrow(merge_counts, _STRIPE_SCHEMA)
        .collect()
    ):
        stripes[row.stripe][:] = _unpack_counts(row.counts)
    return totals


def _pack_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = {
        stripe: zlib.compress(counts, 1)
        for stripe, counts in stripes.items()
        if counts.any()
    }
    return pa.record_batch(
        {
            "stripe": pa.array(list(compressed), pa.int32()),
            "counts": pa.array(compressed.values(), pa.binary()),
        }
    )


def _unpack_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed), np.int64)
