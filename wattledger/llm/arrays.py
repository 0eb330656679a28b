"""NumPy and Arrow helpers shared by several operators."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from wattledger.settings import get_shuffle_partitions

# Odd multiplier for mixing the bits of a 64-bit value (Fibonacci hashing): 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_FAN_IN = 16


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    values = (starts + sizes - sizes.cumsum()).repeat(sizes)
    values += np.arange(len(values))
    return values


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the slices between ``bounds`` in a zero-copy binary array, which Arrow handles much faster than lists."""
    offsets = pa.array(bounds.astype(np.int64) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary(array: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Decode an array created by ``as_binary`` into its values and bounds."""
    offsets = np.frombuffer(
        array.buffers()[1], np.int32, len(array) + 1, 4 * array.offset
    )
    values = np.frombuffer(array.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = 2**18
) -> Iterator[list[bytes]]:
    """Yield whole texts in order, in chunks of about ``chunk_bytes``, to keep derived arrays small."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    for start, stop in pairwise([*run_starts(end_offsets // chunk_bytes), len(texts)]):
        yield texts[start:stop].to_pylist()


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Yield the ``text`` column of each record batch in chunks."""
    for batch in batches:
        yield from chunk_texts(batch["text"])


def aggregate_counts(
    df: DataFrame, size: int, update_counters: Callable[[np.ndarray, list[bytes]], None]
) -> np.ndarray:
    """Compute ``size`` counters over ``text``: run ``update_counters`` per partition, then sum by tree reduction."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for texts in iter_text_chunks(batches):
            update_counters(counters, texts)
        yield _compress_counters(counters)

    def sum_counters(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        buffers = (
            zlib.decompress(compressed.as_py())
            for batch in batches
            for compressed in batch["counters"]
        )
        return sum(
            (np.frombuffer(buffer, np.int64) for buffer in buffers),
            np.zeros(size, np.int64),
        )

    totals = df.select("text").mapInArrow(count_partition, "counters binary")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    while True:
        num_partitions = ceil(num_partitions / _FAN_IN)
        totals = totals.repartition(num_partitions).mapInArrow(
            lambda batches: iter([_compress_counters(sum_counters(batches))]),
            totals.schema,
        )
        if num_partitions == 1:
            return sum_counters(totals.toArrow().to_batches())


def _compress_counters(counters: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"counters": [zlib.compress(counters, 1)]})
