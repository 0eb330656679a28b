"""Exact top-k search by inner product: tiled matrix multiplication, partial selection and a tree merge.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each
(block, shard) pair is multiplied tile by tile in one task, which keeps only each query's top matches.
These partial results are merged with a bounded fan-in. Neither side is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.corpus import deduplicate_by_id
from wattledger.settings import get_shuffle_partitions

_TILE_CELLS = 2**20
_MIN_SHARD_ROWS = 1024
_MAX_SCORE = 2**63 - 1
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "shard", "vec_id", "score")]
)


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any component is null or non-finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 16_384,
    fan_in: int = 8,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, excluding the query's own vec_id.

    Both inputs need a vec_id and an integer array ``vector``; other columns are ignored. The output
    has query_id, rank (1-based), vec_id and score. Ties go to the smaller vec_id.

    Rows with a null id, vector or vector element are dropped. Duplicate ids keep the greatest
    vector. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    A query without candidates produces no rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2.")
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    candidate_count = candidates.count()
    num_blocks = max(1, ceil(queries.count() / block_rows))
    shards_for_parallelism = min(
        ceil(get_shuffle_partitions(candidates.sparkSession) / num_blocks),
        ceil(candidate_count / _MIN_SHARD_ROWS),
    )
    num_shards = max(1, ceil(candidate_count / block_rows), shards_for_parallelism)

    def search_shard(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        return pa.Table.from_batches(
            _search_tiles(block, shard.sort_by("vec_id"), key[1].as_py(), k),
            _MATCH_SCHEMA,
        )

    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    grouped_candidates = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    matches = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_shard, "query_id long, shard long, vec_id long, score long"
    )
    top_matches = matches.select(
        "query_id",
        "shard",
        F.expr("array(struct(-score as cost, vec_id))").alias("best"),
    )
    while True:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_matches = top_matches.groupBy(
            "query_id", F.expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged.alias("best"))
        if (num_shards := ceil(num_shards / fan_in)) == 1:
            break
    ranked = top_matches.select(
        "query_id", F.posexplode("best").alias("position", "match")
    )
    return ranked.selectExpr(
        "query_id", "position + 1 as rank", "match.vec_id", "-match.cost as score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "cast(vec_id as long) as vec_id", "cast(vector as array<long>) as vector"
    )
    return deduplicate_by_id(typed, "vec_id", "vector").where(
        "forall(vector, x -> x is not null)"
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each vector to a hash partition and replicate it for every partition of the other side."""
    partitioned = vectors.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
    )
    return partitioned.withColumn(
        replica_col, F.expr(f"explode(sequence(0L, {num_replicas - 1}L))")
    )


def _search_tiles(
    block: pa.Table, shard: pa.Table, shard_id: int, k: int
) -> Iterator[pa.RecordBatch]:
    if not (block.num_rows and shard.num_rows):
        return
    queries = _to_matrix(block["vector"])
    candidates = _to_matrix(shard["vector"])
    num_dims = min(queries.shape[1], candidates.shape[1])
    # Doubles are fast and exact for integers below 2^53; larger scores need Python integers to stay exact.
    dtype = (
        np.float64
        if _max_abs_value(queries) * _max_abs_value(candidates) * num_dims < 2**53
        else object
    )
    queries = queries[:, :num_dims].astype(dtype)
    candidates = candidates[:, :num_dims].astype(dtype)
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()

    tile_rows = max(1, _TILE_CELLS // len(candidates))
    for start in range(0, len(queries), tile_rows):
        scores = np.clip(
            queries[start : start + tile_rows] @ candidates.T, -_MAX_SCORE, _MAX_SCORE
        ).astype(np.int64)
        rows, columns = _top_k_indices(scores, min(k + 1, len(candidates)))
        matched_query_ids = query_ids[start + rows]
        matched_candidate_ids = candidate_ids[columns]
        batch = pa.record_batch(
            [
                matched_query_ids,
                np.full(len(rows), shard_id),
                matched_candidate_ids,
                scores[rows, columns],
            ],
            _MATCH_SCHEMA,
        )
        yield batch.filter(matched_query_ids != matched_candidate_ids)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores without a full sort. Ties go to the lower column index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    ties_to_keep = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= ties_to_keep))
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
