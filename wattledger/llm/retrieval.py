"""A BM25 inverted index (Robertson and Zaragoza, 2009) that is sharded by document.

Term statistics are computed over the whole corpus, so scores are comparable across shards and per-shard
top-k results can be merged into a global top-k. Terms are hashed into a fixed-size table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.arrays import (
    chunk_texts,
    concat_ranges,
    run_starts,
    aggregate_counts,
)
from wattledger.llm.words import WordSpans

K1, B = 1.2, 0.75

_TERM_BITS = 20
# Per-document overhead added to the text size, so that a shard of empty texts is also bounded.
ROW_BYTES = 256
# Number of scores accumulated per tile, chosen to fit in the CPU cache.
_TILE_SCORES = 2**17
_LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class CorpusStatistics:
    """Global statistics used by every shard (5 MiB for any corpus). A shared term occurs in at least two documents."""

    idf: np.ndarray
    is_shared: np.ndarray
    mean_words: float
    size_bytes: int

    @staticmethod
    def of(documents: DataFrame) -> CorpusStatistics:
        """Compute the statistics in a single pass over ``text``, which must be binary and non-null."""

        def update_counters(counters: np.ndarray, texts: list[bytes]) -> None:
            doc_freq, totals = np.split(counters, [2**_TERM_BITS])
            words = WordSpans.of(texts)
            hashes = words.hashes()
            np.add.at(doc_freq, _count_terms(words, hashes)[1], 1)
            totals += (
                len(texts),
                len(hashes),
                sum(len(text) + ROW_BYTES for text in texts),
            )

        doc_freq, (n_docs, n_words, size) = np.split(
            aggregate_counts(documents, 2**_TERM_BITS + 3, update_counters),
            [2**_TERM_BITS],
        )
        idf = np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        return CorpusStatistics(
            idf.astype(np.float32),
            doc_freq > 1,
            max(1.0, n_words / max(1, n_docs)),
            int(size),
        )


class IndexShard:
    """The inverted index for one shard. Documents are identified by their position in the shard."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, statistics: CorpusStatistics
    ) -> None:
        documents, terms, impacts = _build_postings(texts, statistics)
        by_term = np.sort(terms << 32 | np.arange(len(terms))) & (2**32 - 1)
        self._documents = documents[by_term]
        self._impacts = impacts[by_term]
        term_starts = run_starts(terms[by_term])
        sizes = np.diff(term_starts, append=len(terms))

        # A document's query consists of the terms it shares with at least one other document in the shard.
        list_start, list_size = np.empty((2, len(terms)), np.int32)
        list_start[by_term], list_size[by_term] = np.repeat(
            term_starts, sizes
        ), np.repeat(sizes, sizes)
        shared = np.flatnonzero(list_size > 1)
        self._list_start = list_start[shared]
        self._list_size = list_size[shared]
        self._term_weight = impacts[shared]
        self._query_bounds = np.searchsorted(
            documents[shared], np.arange(len(texts) + 1)
        ).tolist()

    def neighbours(
        self, seed_doc: int, unused_mask: np.ndarray, query_terms: int
    ) -> Iterator[int]:
        """Yield every unused document that shares a term with ``seed_doc``, in descending score order per query.

        The first query uses the seed's ``query_terms`` highest-weighted terms. Once its results are
        exhausted, the next batch of terms is queried, until all terms have been used.
        """
        start, end = self._query_bounds[seed_doc : seed_doc + 2]
        terms = start + np.argsort(-self._term_weight[start:end], kind="stable")
        is_candidate = unused_mask.copy()
        for offset in range(0, len(terms), query_terms):
            scores = (
                self._scores(terms[offset : offset + query_terms], len(is_candidate))
                * is_candidate
            )
            while scores[best_doc := int(scores.argmax())] > 0:
                scores[best_doc], is_candidate[best_doc] = 0, False
                yield best_doc

    def _scores(self, query: Sequence[int], documents: int) -> np.ndarray:
        sizes = self._list_size[query]
        postings = concat_ranges(self._list_start[query], sizes)
        return np.bincount(
            self._documents[postings], self._impacts[postings], documents
        )


class TopKAccumulator:
    """Track the top-k documents for a batch of queries, given as flattened ``terms`` delimited by ``bounds``.

    Each result is packed into a sort key that is larger for higher scores, with ties favoring lower document numbers.
    """

    def __init__(
        self, terms: np.ndarray, bounds: np.ndarray, limits: np.ndarray
    ) -> None:
        self._terms, self._term_at = np.unique(terms, return_inverse=True)
        self._query_at = np.arange(len(limits)).repeat(np.diff(bounds))
        self._depths = limits
        self._queries = [np.zeros(0, np.int64)]
        self._keys = [np.zeros(0, np.int64)]
        self._added = 0
        # Minimum score required to enter each query's top-k.
        self._floors = np.full(len(limits), np.finfo(np.float32).tiny, np.float32)

    @staticmethod
    def numbers_of(keys: np.ndarray) -> np.ndarray:
        return ~keys & _LOW_32_MASK

    def add_shard(
        self,
        doc_numbers: np.ndarray,
        wanted: np.ndarray,
        terms: np.ndarray,
        list_ends: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Score a shard's ``wanted`` documents against every query, using postings from ``build_shard_arrays``."""
        if not len(terms) or not wanted.any():
            return
        term_idx = np.searchsorted(terms, self._terms).clip(max=len(terms) - 1)
        sizes = np.diff(list_ends, prepend=0)[term_idx] * (
            terms[term_idx] == self._terms
        )
        postings = concat_ranges(list_ends[term_idx] - sizes, sizes)
        eligible = np.flatnonzero(wanted.take(documents.take(postings)))
        postings = postings[eligible]
        bounds = np.searchsorted(eligible, np.append(0, sizes.cumsum()))
        columns = (wanted.cumsum() - 1).take(documents.take(postings))
        impacts = impacts.take(postings)

        sizes = np.diff(bounds).take(self._term_at)
        matched = np.flatnonzero(sizes > 0)
        queries = self._query_at[matched]
        starts = bounds.take(self._term_at[matched])
        sizes = sizes[matched]
        query_starts = run_starts(queries)
        rows = np.arange(len(query_starts)).repeat(
            np.diff(query_starts, append=len(queries))
        )
        doc_numbers = doc_numbers[wanted]
        capacity = self._depths.sum()
        tile_rows = max(1, _TILE_SCORES // len(doc_numbers))
        for row, (start, end) in zip(
            count(0, tile_rows), pairwise([*query_starts[::tile_rows], len(queries)])
        ):
            tile_queries = queries[query_starts[row : row + tile_rows]]
            postings = concat_ranges(starts[start:end], sizes[start:end])
            flat_idx = ((rows[start:end] - row) * len(doc_numbers)).repeat(
                sizes[start:end]
            )
            flat_idx += columns.take(postings)
            scores = np.zeros(len(tile_queries) * len(doc_numbers), np.float32)
            np.add.at(scores, flat_idx, impacts.take(postings))
            self._admit(
                tile_queries, scores.reshape(len(tile_queries), -1), doc_numbers
            )
            if self._added > capacity:
                self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Truncate each query's results to its top-k. Return the flattened keys, best first, and per-query bounds."""
        queries = np.concatenate(self._queries)
        keys = np.concatenate(self._keys)
        by_key = np.argsort(-keys)
        order = by_key[
            np.sort(queries[by_key] << 32 | np.arange(len(keys))) & _LOW_32_MASK
        ]
        counts = np.bincount(queries, minlength=len(self._depths))
        sizes = np.minimum(counts, self._depths)
        top_idx = order[concat_ranges(counts.cumsum() - counts, sizes)]
        bounds = np.append(0, sizes.cumsum())
        self._queries, self._keys, self._added = (
            [queries[top_idx]],
            [keys := keys[top_idx]],
            0,
        )
        at_limit = np.flatnonzero(sizes == self._depths)
        self._floors[at_limit] = (
            (keys[bounds[at_limit + 1] - 1] >> 32).astype(np.int32).view(np.float32)
        )
        return keys, bounds

    def _admit(
        self, queries: np.ndarray, scores: np.ndarray, doc_numbers: np.ndarray
    ) -> None:
        rows, columns = np.divmod(
            np.flatnonzero(scores >= self._floors[queries, None]), len(doc_numbers)
        )
        hit_scores = scores[rows, columns]
        limits = self._depths[queries]
        if len(
            overflow := np.flatnonzero(
                np.bincount(rows, minlength=len(queries)) > limits
            )
        ):
            self._floors[queries[overflow]] = np.sort(scores[overflow])[
                np.arange(len(overflow)), -limits[overflow]
            ]
            top_idx = np.flatnonzero(hit_scores >= self._floors[queries][rows])
            rows = rows[top_idx]
            columns = columns[top_idx]
            hit_scores = hit_scores[top_idx]
        # The bit patterns of positive floats sort in the same order as their values.
        self._keys.append(
            hit_scores.view(np.int32).astype(np.int64) << 32
            | _LOW_32_MASK - doc_numbers[columns]
        )
        self._queries.append(queries[rows])
        self._added += len(rows)


def build_shard_arrays(
    texts: pa.Array, statistics: CorpusStatistics
) -> dict[str, np.ndarray]:
    """Build a shard's storage arrays: postings for shared terms, and those terms per document by descending weight."""
    documents, terms, impacts = _build_postings(texts, statistics)
    shared = np.flatnonzero(statistics.is_shared[terms])
    documents = documents[shared]
    terms = terms[shared]
    impacts = impacts[shared]
    by_term = np.sort(terms << 32 | np.arange(len(terms))) & _LOW_32_MASK
    by_weight = np.argsort(
        (documents.astype(np.int64) << 32) - impacts.view(np.int32), kind="stable"
    )
    term_starts = run_starts(terms[by_term])
    return {
        "terms": terms[by_term[term_starts]].astype(np.int32),
        "list_ends": np.append(term_starts, len(terms))[1:].astype(np.int32),
        "documents": documents[by_term].astype(np.min_scalar_type(len(texts))),
        "impacts": impacts[by_term],
        "queries": terms[by_weight].astype(np.int32),
        "query_bounds": np.searchsorted(documents, np.arange(len(texts) + 1)).astype(
            np.int32
        ),
    }


def _build_postings(
    texts: pa.Array | pa.ChunkedArray, statistics: CorpusStatistics
) -> list[np.ndarray]:
    """Return document, term and BM25 weight arrays for all distinct document-term pairs, sorted by document."""
    chunk_postings, doc_offset = [], 0
    for chunk in chunk_texts(texts):
        words = WordSpans.of(chunk)
        documents, terms, term_freqs = _count_terms(words, words.hashes())
        length_norm = K1 * (
            1
            - B
            + B * np.bincount(words.text, minlength=len(chunk)) / statistics.mean_words
        )
        impacts = (
            statistics.idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[documents])
        )
        chunk_postings.append(
            (
                (doc_offset + documents).astype(np.int32),
                terms,
                impacts.astype(np.float32),
            )
        )
        doc_offset += len(chunk)
    return [np.concatenate(column) for column in zip(*chunk_postings, strict=True)]


def _count_terms(
    words: WordSpans, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs = np.sort(
        words.text << _TERM_BITS | (hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64)
    )
    starts = run_starts(pairs)
    return (
        pairs[starts] >> _TERM_BITS,
        pairs[starts] & (2**_TERM_BITS - 1),
        np.diff(starts, append=len(pairs)),
    )
