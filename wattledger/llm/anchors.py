"""Minimizers (Roberts et al., 2004): short substrings that fingerprint the windows containing them.

A *window* is a fixed-length substring starting at any byte offset. Its *anchor* (minimizer) is the
shorter fixed-length substring within it that has the smallest hash. Identical windows have the same
anchor, as do most adjacent windows, so a text has far fewer anchors than bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.arrays import HASH_MULTIPLIER, chunk_texts, run_starts

_WINDOWS_PER_BATCH = 2**15
_ANCHOR_SCHEMA = (
    "anchor long, doc_id long, origin int, start int, windows int, occurrences int"
)


def find_anchors(
    segments: DataFrame, window_size: int, anchor_size: int, block_size: int
) -> DataFrame:
    """Find runs of consecutive windows that share an anchor in ``segments`` (doc_id, origin, text).

    ``origin`` is the segment's offset in its document. Each segment must be at least one window long.

    Returns one row per run: the anchor hash, doc_id, origin, the document offset of the first window,
    the window count and the anchor's occurrence count. An anchor occurs more than once in a run only
    in periodic text, where runs are split after every multiple of ``block_size``.
    """
    column_names = [field.split()[0] for field in _ANCHOR_SCHEMA.split(",")]

    def find_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, origins, row_offset = (
                batch["doc_id"].to_numpy(),
                batch["origin"].to_numpy(),
                0,
            )
            for texts in chunk_texts(batch["text"]):
                buffer, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(
                    [len(text) for text in texts]
                )
                offsets = range(0, len(buffer) - window_size + 1, _WINDOWS_PER_BATCH)
                runs = [
                    _runs(buffer, ends, offset, window_size, anchor_size, block_size)
                    for offset in offsets
                ]
                hashes, text_idx, starts, windows, occurrences = map(
                    np.concatenate, zip(*runs, strict=True)
                )
                rows, row_offset = row_offset + text_idx, row_offset + len(texts)
                int_cols = [
                    col.astype(np.int32)
                    for col in (
                        origins[rows],
                        origins[rows] + starts,
                        windows,
                        occurrences,
                    )
                ]
                yield pa.record_batch(
                    [hashes.view(np.int64), doc_ids[rows], *int_cols], column_names
                )

    return segments.mapInArrow(find_in_partition, _ANCHOR_SCHEMA)


def _runs(
    buffer: np.ndarray,
    ends: np.ndarray,
    offset: int,
    window_size: int,
    anchor_size: int,
    block_size: int,
) -> list[np.ndarray]:
    """Return each run's hash, text index, start, window count and occurrences for a slice of concatenated texts."""
    data = buffer[offset : offset + _WINDOWS_PER_BATCH + window_size - 1]
    hashes = (
        _rolling_reduce(data.astype(np.uint64), anchor_size, _combine_hashes)
        * HASH_MULTIPLIER
    )
    # Store the position in the low bits so that ties resolve to the leftmost substring.
    position_mask = np.uint64(2 ** (_WINDOWS_PER_BATCH + window_size).bit_length() - 1)
    sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _rolling_reduce(
        sort_keys,
        window_size - anchor_size + 1,
        lambda left, right, _: np.minimum(left, right),
    )

    boundaries = np.concatenate([ends, ends - window_size + 1]) - offset
    starts = np.union1d(
        run_starts(min_keys),
        boundaries[(boundaries > 0) & (boundaries < len(min_keys))],
    )
    text_idx = np.searchsorted(ends, offset + starts, side="right")
    in_bounds = offset + starts + window_size <= ends[text_idx]
    windows = np.diff(starts, append=len(min_keys))[in_bounds]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    anchors = hashes[min_keys[starts] & position_mask]
    positions = offset + starts - np.append(0, ends)[text_idx]

    run_idx = reduce(
        np.union1d, map(run_starts, (anchors, text_idx, positions // block_size))
    )
    occurrences = np.diff(run_idx, append=len(starts))
    return [
        anchors[run_idx],
        text_idx[run_idx],
        positions[run_idx],
        np.add.reduceat(windows, run_idx),
        occurrences,
    ]


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the span covered."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    return left * np.uint64(pow(int(HASH_MULTIPLIER), width, 2**64)) + right
