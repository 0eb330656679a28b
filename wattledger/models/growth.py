"""Level-wise random forest training on a large table, one level of all trees per pass (Panda et al., 2009).

The algorithm follows MLlib: 32 bins per feature, Poisson bootstrap sampling for each tree, and splits
that maximize variance reduction. Rows are binned once and stored in blocks with one byte per feature.
Each pass builds histograms per block and aggregates them by tree to choose the splits. Only the smaller
child of a split is counted; its sibling's histogram is derived by subtraction from the parent's.

Each histogram entry is a complex number (real: row count, imaginary: label sum), so one addition
updates both. Block assignment and sampling depend only on the row ids and the seed, not on the cluster.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.models.matrix import uniform_by_id
from wattledger.models.trees import NODE, Grove
from wattledger.operators.checkpoints import SHUFFLE_CLEANUP_CONF, temporary_folder
from wattledger.settings import create_session_with_overrides

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are quantiles of a sample. All rows are then binned and used for training.
_BINS = 32
_BIN_EDGE_SAMPLE_ROWS = 10_000
# Each block shuffles one histogram per node, so blocks are as large as comfortably fits in a task.
_BLOCK_ROWS = 2**20
_TILE_ROWS = 2**16
_TASKS_PER_CORE = 2
_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}
_BLOB_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}

# Maps a uniform 16-bit random draw to a Poisson(1) bootstrap weight.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
)
_FIRST_NONZERO_DRAW = int(np.searchsorted(_POISSON_TABLE, 1))
# Nodes are stored in level order. Rows at or below ``bin`` go left; a leaf uses the last bin and is its own ``left``.
_TRAINING_NODE_DTYPE = np.dtype(
    [
        ("feature", "<i4"),
        ("bin", "u1"),
        ("depth", "u1"),
        ("left", "<i4"),
        ("total", "<c16"),
        ("gain", "<f8"),
    ]
)


@dataclass(frozen=True)
class TreeParams:
    """Training hyperparameters. ``features_per_split`` accepts the values of MLlib's ``featureSubsetStrategy``."""

    trees: int
    max_depth: int
    min_leaf_rows: int
    seed: int
    bootstrap: bool
    features_per_split: str
    features: int
    min_gain: float

    @property
    def tried_features(self) -> int:
        count = self.features
        strategy = self.features_per_split.lower()
        subset_sizes = {
            "all": count,
            "sqrt": math.sqrt(count),
            "log2": math.log2(count),
            "onethird": count / 3,
        }
        subset_sizes["auto"] = subset_sizes["all" if self.trees == 1 else "onethird"]
        if strategy in subset_sizes:
            return max(1, math.ceil(subset_sizes[strategy]))
        return (
            int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * count)
        )

    def random(self, *spawn_key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed % 2**64, spawn_key=spawn_key)
        )


class _BinnedBlock:
    """An in-memory block of binned rows. Each tile has a bitmap per feature and bin, marking rows above that bin."""

    def __init__(self, block_id: int, bins: pa.Buffer, labels: bytes) -> None:
        self.number = block_id
        self.labels = np.frombuffer(labels)
        self.tiles = []
        self.bins = np.frombuffer(bins, np.uint8).reshape(len(self.labels), -1)
        bin_ids = np.arange(_BINS, dtype=np.uint8)[:, None]
        for start in range(0, len(self.labels), _TILE_ROWS):
            columns = self.bins[start : start + _TILE_ROWS].T.copy()
            self.tiles.append(
                (
                    start,
                    np.concatenate(
                        [np.packbits(column > bin_ids, axis=1) for column in columns]
                    ),
                )
            )


def grow_forest(train_df: DataFrame, num_rows: int, params: TreeParams) -> Grove:
    """Train a forest on all rows of ``train_df``, which must have an id, a feature array and a label."""
    spark = create_session_with_overrides(
        train_df.sparkSession, SHUFFLE_CLEANUP_CONF | _TASK_PER_FILE_CONF
    )
    sample = (
        train_df.where(uniform_by_id("bins") < _BIN_EDGE_SAMPLE_ROWS / num_rows)
        .select("features")
        .toArrow()
    )
    edges = [
        _compute_bin_edges(values)
        for values in _to_matrix(sample["features"].combine_chunks()).T
    ]
    num_blocks = math.ceil(num_rows / _BLOCK_ROWS)
    # With few blocks cores would sit idle, so several tasks read each block, each handling a shard of the trees.
    num_shards = min(
        params.trees,
        max(1, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism // num_blocks),
    )

    with temporary_folder(train_df.sparkSession, "forest") as folder:
        blocks_df = _build_binned_blocks(train_df, edges, num_blocks)
        blocks_df.write.options(**_BLOB_WRITE_OPTIONS).parquet(f"{folder}/blocks")
        stored_df = spark.read.schema(blocks_df.schema).parquet(f"{folder}/blocks")
        shard_exprs = [
            f"sequence({shard}, {params.trees - 1}, {num_shards}) as trees"
            for shard in range(num_shards)
        ]
        tasks_df = reduce(
            DataFrame.union, [stored_df.selectExpr("*", expr) for expr in shard_exprs]
        )
        trees = (
            _grow_single_block(tasks_df, params)
            if num_blocks == 1
            else _grow_in_passes(tasks_df, params, folder)
        )
    return _finalize_forest(trees, edges, params)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values that define at most ``_BINS`` roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= _BINS:
        return midpoints
    edge_indices = []
    for i, cumulative_count in enumerate(
        (counts.cumsum()[:-1] + counts[1:] / 2).tolist()
    ):
        if cumulative_count > (len(edge_indices) + 1) * len(values) / _BINS:
            edge_indices.append(i)
    return midpoints[edge_indices]


def _build_binned_blocks(
    train_df: DataFrame, edges: Sequence[np.ndarray], num_blocks: int
) -> DataFrame:
    @F.arrow_udf("binary")
    def bin_features(features: pa.Array) -> pa.Array:
        bins = np.column_stack(
            [*map(np.searchsorted, edges, _to_matrix(features).T)]
        ).astype(np.uint8, order="C")
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins)]
        ).cast(pa.binary())

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            rows = pa.Table.from_batches(buffered).sort_by(
                [(name, "ascending") for name in ("id", "bins", "label")]
            )
            bins = (
                rows["bins"]
                .combine_chunks()
                .buffers()[2][: len(rows) * len(edges)]
                .to_pybytes()
            )
            labels = rows["label"].to_numpy().tobytes()
            yield pa.record_batch(
                {
                    "block": [rows["block"][0].as_py()],
                    "bins": [bins],
                    "labels": [labels],
                }
            )

    block_id = F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int").alias("block")
    binned_df = train_df.select(
        block_id,
        "id",
        bin_features("features").alias("bins"),
        F.col("label").cast("double"),
    )
    return binned_df.repartitionById(num_blocks, "block").mapInArrow(
        pack_block, "block long, bins binary, labels binary"
    )


def _grow_in_passes(
    tasks_df: DataFrame, params: TreeParams, folder: str
) -> list[np.ndarray]:
    spark = tasks_df.sparkSession
    schema = "tree long, nodes binary, cells binary"

    def grow_level(
        trees: list[np.ndarray], parents_df: DataFrame | None, depth: int
    ) -> DataFrame:
        broadcast_trees = spark.sparkContext.broadcast(trees)

        def build_partial_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_id, block in _iter_tree_blocks(batches):
                hists = _build_histograms(
                    params, tree_id, broadcast_trees.value[tree_id], depth, block
                )
                yield pa.record_batch(
                    {
                        "tree": [tree_id],
                        "block": [block.number],
                        "cells": [_pack_histograms(hists)],
                    }
                )

        def merge_and_split(partials: pa.Table) -> pa.Table:
            tree_id = partials["tree"][0].as_py()
            block_ids = partials["block"].to_numpy()
            block_hists = (
                _unpack_histograms(partials["cells"][i].as_buffer(), params.features)
                for i in np.argsort(block_ids)
            )
            parent_hists = next(block_hists) if depth else None
            nodes, hists = _split_nodes(
                params,
                tree_id,
                broadcast_trees.value[tree_id],
                depth,
                sum(block_hists),
                parent_hists,
            )
            return pa.table(
                {
                    "tree": [tree_id],
                    "nodes": [nodes.tobytes()],
                    "cells": [_pack_histograms(hists)],
                }
            )

        hists_df = tasks_df.mapInArrow(
            build_partial_histograms, "tree long, block long, cells binary"
        )
        if depth:
            hists_df = hists_df.union(
                parents_df.selectExpr("tree", "-1L as block", "cells")
            )
        by_tree = hists_df.repartition(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "tree"
        ).groupBy("tree")
        by_tree.applyInArrow(merge_and_split, schema).write.options(
            **_BLOB_WRITE_OPTIONS
        ).parquet(f"{folder}/level-{depth}")
        broadcast_trees.destroy()
        return spark.read.schema(schema).parquet(f"{folder}/level-{depth}")

    trees, level_df = [_create_leaves(0, 1, 0)] * params.trees, None
    for depth in range(max(1, params.max_depth)):
        level_df = grow_level(trees, level_df, depth)
        trees = _collect_trees(level_df)
    return trees


def _grow_single_block(tasks_df: DataFrame, params: TreeParams) -> list[np.ndarray]:
    """Grow each tree entirely within one task, since a single block's histograms need no merging."""

    def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id, block in _iter_tree_blocks(batches):
            nodes = _create_leaves(0, 1, 0)
            parent_hists = None
            for depth in range(max(1, params.max_depth)):
                nodes, parent_hists = _split_nodes(
                    params,
                    tree_id,
                    nodes,
                    depth,
                    _build_histograms(params, tree_id, nodes, depth, block),
                    parent_hists,
                )
            yield pa.record_batch({"tree": [tree_id], "nodes": [nodes.tobytes()]})

    return _collect_trees(tasks_df.mapInArrow(grow_trees, "tree long, nodes binary"))


def _build_histograms(
    params: TreeParams, tree_id: int, nodes: np.ndarray, depth: int, block: _BinnedBlock
) -> np.ndarray:
    """Build a block's (feature, node, bin) histograms for the root or for each smaller sibling at ``depth``."""
    num_nodes = len(_smaller_siblings(nodes, depth)) if depth else 1
    num_rows = len(block.labels)
    hists = np.zeros((params.features, num_nodes * _BINS), complex)
    level_splits = list(_iter_level_splits(nodes, depth))
    if params.bootstrap:
        draws = (
            params.random(0, tree_id, block.number)
            .bit_generator.random_raw(num_rows // 4 + 1)
            .view("<u2")[:num_rows]
        )
    else:
        draws = np.full(num_rows, _FIRST_NONZERO_DRAW, np.uint16)

    for start, split_bitmaps in block.tiles if num_nodes else ():
        memberships = np.packbits(
            draws[start : start + _TILE_ROWS] >= _FIRST_NONZERO_DRAW
        )[None]
        for parent_indices, bitmap_indices, flip_masks in level_splits:
            branch_masks = split_bitmaps.take(bitmap_indices, axis=0)
            branch_masks ^= flip_masks
            memberships = np.bitwise_and(
                branch_masks, memberships.take(parent_indices, axis=0), out=branch_masks
            )
        row_indices, node_indices = _decode_memberships(memberships)
        row_indices = start + row_indices
        node_offsets = node_indices * _BINS
        row_stats = np.empty(len(row_indices), complex)
        row_stats.real = _POISSON_TABLE.take(draws.take(row_indices))
        row_stats.imag = row_stats.real * block.labels.take(row_indices)
        for hist, feature_bins in zip(
            hists, block.bins.take(row_indices, axis=0).T, strict=True
        ):
            np.add.at(hist, node_offsets + feature_bins, row_stats)
    return hists.reshape(params.features, num_nodes, _BINS)


def _iter_level_splits(
    nodes: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield parent indices, split bitmap indices and XOR masks (0xFF for a left child) per level down to ``depth``."""
    is_internal = nodes["left"] != np.arange(len(nodes))
    for level in range(1, depth + 1):
        parents = nodes[is_internal & (nodes["depth"] == level - 1)]
        is_at_level = nodes["depth"] == level
        node_ids = (
            np.flatnonzero(is_internal & is_at_level)
            if level < depth
            else _smaller_siblings(nodes, depth)
        )
        parent_indices, sides = np.divmod(node_ids - is_at_level.argmax(), 2)
        yield parent_indices, (parents["feature"] * _BINS + parents["bin"])[
            parent_indices
        ], (sides[:, None] - 1).astype(np.uint8)


def _decode_memberships(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bitmap index of each set bit. ``bitmaps`` must be disjoint and is modified in place."""
    node_indices = np.zeros(8 * bitmaps.shape[1], np.min_scalar_type(len(bitmaps) - 1))
    for bit in range((len(bitmaps) - 1).bit_length()):
        odd_bitmaps, bitmaps = bitmaps[1::2], bitmaps[::2]
        bitmaps[: len(odd_bitmaps)] |= odd_bitmaps
        node_indices += np.unpackbits(
            np.bitwise_or.reduce(odd_bitmaps)
        ) * node_indices.dtype.type(2**bit)
    row_indices = np.flatnonzero(np.unpackbits(bitmaps[0]).view(bool))
    return row_indices, node_indices.take(row_indices).astype(np.intp)


def _split_nodes(
    params: TreeParams,
    tree_id: int,
    nodes: np.ndarray,
    depth: int,
    built_hists: np.ndarray,
    parent_hists: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Split the nodes at ``depth``. Return the updated tree and the ``parent_hists`` for the next level."""
    nodes, level_ids, hists = (
        nodes.copy(),
        np.flatnonzero(nodes["depth"] == depth),
        built_hists,
    )
    if not len(level_ids):
        return nodes, hists
    if depth:
        smaller = _smaller_siblings(nodes, depth) - level_ids[0]
        hists = np.empty((params.features, len(level_ids), _BINS), complex)
        hists[:, smaller], hists[:, smaller ^ 1] = (
            built_hists,
            parent_hists - built_hists,
        )
        hists[hists.real == 0] = 0
    else:
        nodes["total"] = hists[0].sum()

    left = hists.cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = (
            left.real
            * right.real
            * (left.imag / left.real - right.imag / right.real) ** 2
        )
    scores[np.minimum(left.real, right.real) < params.min_leaf_rows] = 0
    scores[
        params.random(1, tree_id, depth).random(hists.shape[:2]).argsort(axis=0)
        >= params.tried_features
    ] = 0
    best_scores = scores.max(axis=2)
    counts = nodes["total"].real[level_ids]
    gain = best_scores.max(axis=0) / counts**2
    to_split = np.flatnonzero(
        (gain > 0) & (gain >= params.min_gain) & (depth < params.max_depth)
    )
    feature = best_scores.argmax(axis=0)[to_split]
    split_bin = scores[feature, to_split].argmax(axis=1)

    node_ids = level_ids[to_split]
    children = _create_leaves(len(nodes), 2 * len(to_split), depth + 1)
    nodes["feature"][node_ids], nodes["bin"][node_ids], nodes["left"][node_ids] = (
        feature,
        split_bin,
        children["left"][::2],
    )
    nodes["gain"][node_ids] = (gain * counts)[to_split]
    children["total"] = np.column_stack(
        [side[feature, to_split, split_bin] for side in (left, right)]
    ).ravel()
    return (
        np.append(nodes, children),
        hists[:, to_split if depth + 1 < params.max_depth else []],
    )


def _finalize_forest(
    trained_trees: Sequence[np.ndarray], edges: Sequence[np.ndarray], params: TreeParams
) -> Grove:
    """Convert split bins to thresholds. As in MLlib, all trees with a split weigh equally in feature importances."""
    thresholds = np.array(
        [
            np.pad(bin_edges, (0, _BINS - len(bin_edges)), constant_values=np.inf)
            for bin_edges in edges
        ]
    )
    trees, importances = [], np.zeros(params.features)
    for nodes in trained_trees:
        feature, total = nodes["feature"], nodes["total"]
        fields = (
            feature,
            thresholds[feature, nodes["bin"]],
            nodes["left"],
            total.imag / total.real,
        )
        trees.append(np.asarray(np.rec.fromarrays(fields, NODE)))
        gains = np.bincount(feature, nodes["gain"], params.features)
        importances += gains / (gains.sum() or 1.0)
    return Grove(
        trees, importances / (importances.sum() or 1.0), params.features_per_split
    )


def _create_leaves(first_id: int, count: int, depth: int) -> np.ndarray:
    nodes = np.zeros(count, _TRAINING_NODE_DTYPE)
    nodes["bin"], nodes["depth"], nodes["left"] = (
        _BINS - 1,
        depth,
        first_id + np.arange(count),
    )
    return nodes


def _smaller_siblings(nodes: np.ndarray, depth: int) -> np.ndarray:
    left_ids = np.flatnonzero(nodes["depth"] == depth)[::2]
    counts = nodes["total"].real
    return left_ids + (counts[left_ids + 1] < counts[left_ids])


def _iter_tree_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, _BinnedBlock]]:
    """Yield every (tree id, block) pair assigned to a task."""
    for batch in batches:
        for block_id, bins, labels, tree_ids in zip(*batch.columns, strict=True):
            block = _BinnedBlock(block_id.as_py(), bins.as_buffer(), labels.as_py())
            yield from ((tree_id, block) for tree_id in tree_ids.as_py())


def _collect_trees(trees_df: DataFrame) -> list[np.ndarray]:
    return [
        np.frombuffer(nodes, _TRAINING_NODE_DTYPE)
        for _, nodes in sorted(trees_df.select("tree", "nodes").collect())
    ]


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().fill_null(0).to_numpy().reshape(len(features), -1)


def _pack_histograms(hists: np.ndarray) -> bytes:
    """Serialize histograms as an entry count, a bitmap and the non-empty entries, since deep nodes are sparse."""
    non_empty = hists.real > 0
    return b"".join(
        [
            hists.size.to_bytes(8),
            np.packbits(non_empty).tobytes(),
            hists[non_empty].tobytes(),
        ]
    )


def _unpack_histograms(packed: pa.Buffer, num_features: int) -> np.ndarray:
    hists = np.zeros(int.from_bytes(packed[:8].to_pybytes()), complex)
    bitmap, values = np.split(np.frombuffer(packed, np.uint8)[8:], [len(hists) // 8])
    hists[np.flatnonzero(np.unpackbits(bitmap).view(bool))] = values.view(complex)
    return hists.reshape(num_features, -1, _BINS)
