"""Greedy packing of related documents into chains of context windows that draw from a shared corpus.

Each batch of chains runs one search for all its seed documents, and the results are then assigned one
chain at a time. If other chains have used up a chain's candidates, it retries with a larger top-k, so
each neighbour is the seed's best match among all documents still unassigned at that point.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np

from wattledger.llm.corpus_index import CorpusIndex

# Longer chains need more passes over the index; shorter ones leave more partially filled windows at the end.
_DOCUMENTS_PER_CHAIN = 32
# Limits per search batch; chains that do not fit are deferred to the next batch.
_BLOCK_QUERIES = 2**16
_BLOCK_RESULTS = 2**21
_LEAST_DEPTH = 16
_GROWTH = 8


@dataclass(slots=True)
class _Chain:
    number: int
    depth: int
    seed: int = -1
    # The groups of the seed's terms to query next. Earlier groups have no unassigned results left.
    parts: range = range(0)


class Chains:
    """Assigns each document a ``chain`` and a token offset (``position``); ``lengths`` holds the chain lengths."""

    def __init__(self, index: CorpusIndex, window: int) -> None:
        num_docs = len(index.sizes)
        self.chain = np.zeros(num_docs, np.int32)
        self.position = np.zeros(num_docs, np.int64)
        self.lengths = np.zeros(ceil(num_docs / _DOCUMENTS_PER_CHAIN), np.int64)
        self._index, self._window = index, window
        self._unused = np.ones(num_docs, bool)
        self._left = num_docs
        self._fresh_seeds = (
            doc_idx for doc_idx in range(num_docs) if self._unused[doc_idx]
        )
        self._depth = max(_LEAST_DEPTH, ceil(2 * window / index.sizes.mean()))

        queue = deque(
            _Chain(chain_idx, self._depth) for chain_idx in range(len(self.lengths))
        )
        for chain in queue:
            self._seed_afresh(chain)
        while self._left:
            batch = _take_next_block(queue)
            queries = np.array(
                [
                    (chain.seed, part, chain.depth)
                    for chain in batch
                    for part in chain.parts
                ],
                np.int64,
            )
            results = iter(index.search(*queries.T, self._unused))
            for chain in batch:
                self._extend(chain, [next(results) for _ in chain.parts])
            queue += batch

    def _extend(self, chain: _Chain, results: Sequence[np.ndarray]) -> None:
        """Append neighbours until the window is full or the candidates run out, then set the chain's next query."""
        for part, candidates in zip(chain.parts, results, strict=True):
            for rank in np.flatnonzero(self._unused[candidates]):
                if self._place(chain, candidates[rank]):
                    chain.seed, chain.parts, chain.depth = (
                        candidates[rank],
                        range(1),
                        max(self._depth, 2 * rank),
                    )
                    return
            if len(candidates) == chain.depth:
                chain.parts, chain.depth = range(part, part + 1), min(
                    _GROWTH * chain.depth, _BLOCK_RESULTS
                )
                return
        next_part = chain.parts.stop
        chain.parts, chain.depth = (
            range(
                next_part,
                min(_GROWTH * next_part, self._index.query_counts[chain.seed]),
            ),
            self._depth,
        )
        self._seed_afresh(chain)

    def _seed_afresh(self, chain: _Chain) -> None:
        """Reseed the chain with the next unassigned document until it has a query to run or no documents remain."""
        while self._left and not chain.parts:
            chain.seed = next(self._fresh_seeds)
            chain.parts = range(min(1, self._index.query_counts[chain.seed]))
            self._place(chain, chain.seed)

    def _place(self, chain: _Chain, doc_idx: int) -> bool:
        """Append a document to the chain and return whether it fills the current window."""
        offset = self.lengths[chain.number]
        size = self._index.sizes[doc_idx]
        self.chain[doc_idx], self.position[doc_idx], self._unused[doc_idx] = (
            chain.number,
            offset,
            False,
        )
        self.lengths[chain.number] += size
        self._left -= 1
        return offset % self._window + size >= self._window


def _take_next_block(queue: deque[_Chain]) -> list[_Chain]:
    batch, num_queries, num_results = [], 0, 0
    while queue and num_queries < _BLOCK_QUERIES and num_results < _BLOCK_RESULTS:
        batch.append(chain := queue.popleft())
        num_queries += len(chain.parts)
        num_results += len(chain.parts) * chain.depth
    return batch
