"""A run-length index (r-index) over one shard of passages (Gagie, Navarro and Prezza, 2020).

The Burrows-Wheeler transform (BWT) of repetitive text has few runs. The index stores a few values per
run, including suffix array samples at run boundaries, instead of the text or the full suffix array.
This is enough to traverse every passage backwards and recover, at each position, the lexicographically
preceding suffix and the length of their longest common prefix (LCP).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from wattledger.llm.arrays import run_starts


@dataclass(frozen=True)
class RunIndex:
    """An r-index whose positions are offsets into the concatenated passages, each followed by a unique terminator."""

    terminators: np.ndarray
    # Per run: its first BWT row, and the LF mapping (backward step) of that row.
    heads: np.ndarray
    targets: np.ndarray
    # Per run: the suffix preceding the target row, which is another run's end sample, and their LCP length.
    neighbours: np.ndarray
    overlaps: np.ndarray

    @staticmethod
    def of(passages: Sequence[bytes]) -> RunIndex:
        terminators = np.cumsum([len(passage) + 1 for passage in passages]) - 1
        symbols = np.frombuffer(b"\0".join([*passages, b""]), np.uint8).astype(
            np.int32
        ) + len(passages)
        symbols[terminators] = np.arange(len(passages))

        bwt_positions = _sort_suffixes(symbols) - 1
        bwt_positions[bwt_positions < 0] = len(symbols) - 1
        bwt = symbols[bwt_positions]
        heads = run_starts(bwt).astype(np.int32)
        by_symbol = np.argsort(
            bwt[heads].astype(np.min_scalar_type(symbols.max())), kind="stable"
        )
        run_lengths = np.diff(heads, append=len(symbols))[by_symbol]
        first_samples = bwt_positions[heads[by_symbol]]
        last_samples = bwt_positions[heads[by_symbol] + run_lengths - 1]

        lf_targets, predecessors, lcp_lengths = np.empty((3, len(heads)), np.int32)
        lf_targets[by_symbol] = np.cumsum(run_lengths) - run_lengths
        predecessors[by_symbol] = np.roll(last_samples, 1)
        lcp_lengths[by_symbol] = np.append(
            0, _common_prefix_lengths(symbols, first_samples[1:], last_samples[:-1])
        )
        return RunIndex(terminators, heads, lf_targets, predecessors, lcp_lengths)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse all passages backwards in lockstep, yielding positions, suffix array predecessors and LCP lengths.

        Within a run, the predecessor has the same BWT symbol, so the LCP grows by one. At a run head
        the symbols differ, so the predecessor and LCP are read from the stored samples.
        """
        sizes = np.diff(self.terminators, prepend=-1) - 1
        rows = np.argsort(-sizes, kind="stable").astype(np.int32)
        positions = self.terminators[rows]
        predecessors = self.terminators[rows - 1]
        lcp_lengths = np.zeros(len(rows), np.int32)
        for num_active in np.searchsorted(
            -sizes[rows], -np.arange(sizes.max())
        ).tolist():
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            run_idx = self.heads.searchsorted(rows, side="right") - 1
            run_offsets = rows - self.heads[run_idx]
            predecessors = np.where(
                run_offsets, predecessors[:num_active] - 1, self.neighbours[run_idx]
            )
            lcp_lengths = np.where(
                run_offsets, lcp_lengths[:num_active] + 1, self.overlaps[run_idx]
            )
            rows = self.targets[run_idx] + run_offsets
            yield positions, predecessors, lcp_lengths

    def starts_earlier(self, min_length: int) -> np.ndarray:
        """Return a mask of positions whose next ``min_length`` bytes also occur at an earlier position.

        Matches of at least ``min_length`` link all occurrences into a chain, in which all but the earliest are marked.
        """
        all_positions = np.arange(self.terminators[-1] + 1, dtype=np.int32)
        parents = all_positions.copy()
        for positions, predecessors, lcp_lengths in self.matching_statistics():
            is_match = lcp_lengths >= min_length
            parents[positions[is_match]] = predecessors[is_match]
        linked = pending = np.flatnonzero(parents != all_positions)
        while len(pending):
            current_parents = parents[pending]
            parents[pending] = grandparents = parents[current_parents]
            pending = pending[grandparents != current_parents]
        earliest = all_positions.copy()
        np.minimum.at(earliest, parents[linked], all_positions[linked])
        return earliest[parents] < all_positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Manber and Myers, 1993), filling each 63-bit sort key with ranks."""
    ranks, prefix_length = symbols.copy(), 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        keys = ranks.astype(np.int64)
        for shift in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        order = np.argsort(keys)
        keys = keys[order]
        dense_ranks = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        if not len(dense_ranks) or dense_ranks[-1] == len(symbols) - 1:
            return order.astype(np.int32)
        ranks[order[0]], ranks[order[1:]] = 0, dense_ranks
        prefix_length *= 63 // rank_bits


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes. Terminators are unique, so matches never cross them."""
    lcp_lengths = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    length = 0
    while len(active_pairs):
        matched = np.flatnonzero(symbols[length:][left] == symbols[length:][right])
        active_pairs = active_pairs[matched]
        left = left[matched]
        right = right[matched]
        length = length + 1
        lcp_lengths[active_pairs] = length
    return lcp_lengths
