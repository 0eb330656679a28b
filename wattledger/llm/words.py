"""Vectorized word spans and hashes over small batches of texts, for tasks that count or look up words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wattledger.llm.arrays import HASH_MULTIPLIER, find_true_runs

# Lowercases A to Z and maps non-alphanumeric ASCII bytes to 0. Non-ASCII bytes are unchanged.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Each word's byte span in ``joined`` (the concatenated, newline-terminated texts) and the index of its source text."""

    joined: bytes
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray
    text_starts: np.ndarray
    eight_bytes_at: np.ndarray

    @staticmethod
    def of(texts: Sequence[bytes]) -> WordSpans:
        joined = b"\n".join([*texts, b""])
        case_folded = joined.translate(_CASE_FOLD_TABLE) + bytes(8)
        starts, ends = find_true_runs(np.frombuffer(case_folded, np.uint8) != 0)
        text_starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        eight_bytes_at = np.ndarray(len(joined), "<u8", case_folded, strides=1)
        return WordSpans(
            joined,
            np.ascontiguousarray(starts),
            ends - starts,
            text_indices,
            text_starts,
            eight_bytes_at,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's length and its first and last eight bytes."""
        return self._hash(self.starts, self.lengths)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words of at least ``length`` bytes and their prefix hashes, inverted to differ from word hashes."""
        word_indices = np.flatnonzero(self.lengths >= length)
        return word_indices, ~self._hash(self.starts[word_indices], np.int64(length))

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        masks = _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = (
            self.eight_bytes_at[starts] & masks
        ) * HASH_MULTIPLIER + lengths.astype(np.uint64)
        hashes ^= hashes >> np.uint64(32)
        hashes = (
            hashes + (self.eight_bytes_at[starts + np.maximum(lengths - 8, 0)] & masks)
        ) * HASH_MULTIPLIER
        return hashes ^ (hashes >> np.uint64(32))
