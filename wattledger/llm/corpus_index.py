"""A sharded BM25 index on shared storage. Each search scans all shards.

Documents are numbered in doc_id order, so results do not depend on shard assignment.
Texts, postings and token ids stay on the executors; the driver holds only a few integers per document.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import run_starts
from wattledger.llm.retrieval import (
    ROW_BYTES,
    CorpusStatistics,
    TopKAccumulator,
    build_shard_arrays,
)
from wattledger.llm.tokens import Vocabulary
from wattledger.operators.checkpoints import SHUFFLE_CLEANUP_CONF, scratch_folder
from wattledger.settings import create_session_with_overrides

_POSTINGS = ("terms", "list_ends", "documents", "impacts")
_ARRAYS = (*_POSTINGS, "queries", "query_bounds", "sizes", "ids")
_SHARDS = ", ".join(
    [
        "shard long, doc_ids array<long>, digests array<long>",
        *[f"{name} binary" for name in _ARRAYS],
    ]
)
# Each row is an entire shard, so writers and readers must buffer only a few rows at a time.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 2**22,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_SMALL_BATCHES = {
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**20,
}


class CorpusIndex:
    """A sharded index of ``texts``.

    ``sizes`` (token counts) and ``query_counts`` (queries per seed document) are indexed by document number.
    """

    def __init__(
        self,
        texts: DataFrame,
        statistics: Broadcast,
        vocabulary: Vocabulary,
        query_terms: int,
        shard_bytes: int,
    ) -> None:
        self._context = texts.sparkSession.sparkContext
        self._query_terms = query_terms
        index_dir = _write_shards(texts, statistics, vocabulary, shard_bytes)
        self.shards = texts.sparkSession.read.schema(_SHARDS).parquet(index_dir)
        # A search task scans many shards and must keep only one in memory at a time.
        search_session = create_session_with_overrides(
            texts.sparkSession, _SMALL_BATCHES | SHUFFLE_CLEANUP_CONF
        )
        self._one_by_one = search_session.read.schema(_SHARDS).parquet(index_dir)
        metadata = self.shards.select(
            "shard", "doc_ids", "digests", "sizes", "query_bounds"
        ).toArrow()
        keys = pa.table(
            {name: pc.list_flatten(metadata[name]) for name in ("doc_ids", "digests")}
        )
        order = pc.sort_indices(
            keys, [(name, "ascending") for name in keys.column_names]
        ).to_numpy()
        self.sizes = np.concatenate([_load(sizes) for sizes in metadata["sizes"]])[
            order
        ]
        term_counts = np.concatenate(
            [np.diff(_load(bounds)) for bounds in metadata["query_bounds"]]
        )[order]
        self.query_counts = -(-term_counts // query_terms)
        shard_ends = np.cumsum(pc.list_value_length(metadata["doc_ids"]).to_numpy())
        doc_numbers = np.split(np.argsort(order).astype(np.uint32), shard_ends[:-1])
        self.numbers = self._context.broadcast(
            dict(zip(metadata["shard"].to_pylist(), doc_numbers, strict=True))
        )

    def search(
        self,
        seeds: np.ndarray,
        parts: np.ndarray,
        depths: np.ndarray,
        unused: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each query's top-k unused documents across the corpus, best first, with k given by ``depths``.

        A query is a slice of a seed's terms: part 0 is the top ``query_terms`` by weight, part 1 the next, and so on.
        """
        queries_bc = self._context.broadcast(
            (*self._terms_of(seeds, parts), depths, np.packbits(unused))
        )
        doc_numbers_bc = self.numbers
        num_tasks = self._context.defaultParallelism

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms, bounds, query_depths, unused_bits = queries_bc.value
            top_k = TopKAccumulator(terms, bounds, query_depths)
            is_unused = np.unpackbits(unused_bits).view(bool)
            for doc_numbers, shard in read_shards(batches, doc_numbers_bc):
                top_k.add_shard(doc_numbers, is_unused[doc_numbers], **shard)
            keys, offsets = top_k.best()
            keys = pa.ListArray.from_arrays(offsets, keys)
            yield pa.record_batch(
                {
                    "query": np.arange(len(query_depths)),
                    "depth": query_depths,
                    "keys": keys,
                }
            )

        # Use one task per core: the more shards a task has scanned, the fewer documents can still enter its top-k.
        postings = self._one_by_one.select("shard", *_POSTINGS).coalesce(num_tasks)
        partial_top_k = postings.mapInArrow(
            search_partition, "query long, depth long, keys array<long>"
        )
        top_k_expr = F.expr(
            "slice(sort_array(flatten(collect_list(keys)), false), 1, int(depth)) as keys"
        )
        merged = (
            partial_top_k.groupBy("query", "depth")
            .agg(top_k_expr)
            .coalesce(num_tasks)
            .toArrow()
        )
        queries_bc.destroy()
        keys, bounds = _flatten_by_query(merged, "keys")
        return np.split(TopKAccumulator.numbers_of(keys), bounds[1:-1])

    def _terms_of(
        self, seeds: np.ndarray, parts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(seeds)
        seeds_bc = self._context.broadcast((order, seeds[order], parts[order]))
        doc_numbers_bc = self.numbers
        size = self._query_terms
        num_tasks = self._context.defaultParallelism

        def look_up_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query, seed, part = seeds_bc.value
            for doc_numbers, shard in read_shards(batches, doc_numbers_bc):
                starts, ends = np.searchsorted(seed, doc_numbers), np.searchsorted(
                    seed, doc_numbers, side="right"
                )
                bounds, terms_by_query = shard["query_bounds"], {}
                for doc in np.flatnonzero(starts < ends):
                    terms = shard["queries"][bounds[doc] : bounds[doc + 1]]
                    terms_by_query |= {
                        query[i]: terms[part[i] * size :][:size]
                        for i in range(starts[doc], ends[doc])
                    }
                if terms_by_query:
                    yield pa.record_batch(
                        {
                            "query": list(terms_by_query),
                            "terms": list(terms_by_query.values()),
                        }
                    )

        queries = self._one_by_one.select("shard", "queries", "query_bounds").coalesce(
            num_tasks
        )
        terms_table = queries.mapInArrow(
            look_up_terms, "query long, terms array<int>"
        ).toArrow()
        seeds_bc.destroy()
        return _flatten_by_query(terms_table, "terms")


def read_shards(
    batches: Iterable[pa.RecordBatch], numbers: Broadcast
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield the document numbers and the remaining columns, as arrays, for each ``CorpusIndex.shards`` row in a task."""
    for batch in batches:
        names = [name for name in batch.column_names if name != "shard"]
        for row, shard_id in enumerate(batch["shard"].to_pylist()):
            columns = {
                name: (
                    _load(batch[name][row])
                    if name in _ARRAYS
                    else batch[name][row].values
                )
                for name in names
            }
            yield numbers.value[shard_id], columns


def _write_shards(
    texts: DataFrame, statistics: Broadcast, vocabulary: Vocabulary, shard_bytes: int
) -> str:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, dtype=np.int64
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise(
                    [*run_starts(ends // shard_bytes), len(batch)]
                )
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in enumerate(
            split_batches(batches), TaskContext.get().partitionId() << 32
        ):
            ids = list(vocabulary.encode(rows["text"]))
            arrays = build_shard_arrays(
                rows["text"], CorpusStatistics(**statistics.value)
            )
            arrays |= {
                "sizes": np.array([len(document) + 1 for document in ids], np.int32),
                "ids": np.concatenate(ids),
            }
            keys = {
                f"{name}s": pa.ListArray.from_arrays([0, len(rows)], rows[name])
                for name in ("doc_id", "digest")
            }
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    **keys,
                    **{name: [_serialize_array(arrays[name])] for name in _ARRAYS},
                }
            )

    index_dir = scratch_folder(texts.sparkSession, "index")
    shards = texts.withColumn("digest", F.xxhash64("text")).mapInArrow(
        build_shards, _SHARDS
    )
    shards.write.options(**_SMALL_ROW_GROUPS).parquet(index_dir)
    return index_dir


def _flatten_by_query(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column in ``query`` order and return its values and offsets."""
    lists = table.sort_by("query")[column].combine_chunks()
    return lists.values.to_numpy(), lists.offsets.to_numpy()


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()


def _load(value: pa.BinaryScalar) -> np.ndarray:
    return np.load(io.BytesIO(value.as_py()))
