"""SimHash near-duplicate detection (Charikar, 2002) using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d only if some variant is within ceil(d / 2) of both.
Each distinct fingerprint therefore emits every variant in its Hamming ball, and the pairs that
collide on a variant are deduplicated and verified.

At distance 4 a ball has 2,081 variants, too many to shuffle individually. The shuffle key is therefore
a variant's bit prefix, called its *cell*: one row represents all of a fingerprint's variants in a
cell, and the receiving task enumerates them. Oversized cells are split by extending the prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from wattledger.llm.arrays import run_starts
from wattledger.llm.components import connected_components, reduce_to_star_edges
from wattledger.llm.corpus import deduplicate_by_id, to_utf8_bytes
from wattledger.llm.skew import salted_join
from wattledger.operators.checkpoints import measure, pin_columnar
from wattledger.operators.joins import join_lookup

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_MIN_CELL_BITS = 4
_SPLIT_BITS = 8
# Initial load factor: cells are sized to hold this fraction of their limit on average.
_CELL_FILL = 1 / 4


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_cell_variants: int = 2**21,
) -> DataFrame:
    """Return doc_id, fingerprint (a long) and component_id, the smallest doc_id in the connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. The result is
    exact; ``max_cell_variants`` only bounds how much a task holds in memory. Texts that are null or have
    no words get fingerprint 0 and are linked like any other. Ids are handled as in ``deduplicate_by_id``,
    other columns are ignored, and empty input produces no rows.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
            )

    fingerprints = pin_columnar(
        deduplicate_by_id(documents).select(
            "doc_id", compute_fingerprints(to_utf8_bytes()).alias("fingerprint")
        )
    )
    nodes = pin_columnar(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("node")
        )
    )
    components = connected_components(
        link_fingerprints(nodes, max_distance, max_cell_variants)
    )
    labelled_nodes = nodes.join(components, "node", "left")
    groups = labelled_nodes.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return salted_join(fingerprints, groups, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer, setting each bit that is set in over half of the shingles' XXH64 hashes.

    A to Z are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[islice(words, n, None) for n in range(min(shingle_words, len(words)))]),
    )
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = 0
    for hashes in batched(
        map(xxh64_digest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, max_cell_variants: int
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within ``max_distance``."""
    radius = (max_distance + 1) // 2

    def find_cell_edges(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        return _link_colliding_variants(cell, key[0].as_py(), radius, max_distance)

    return (
        _cells(nodes, radius, max_cell_variants)
        .groupBy("free_bits", "cell")
        .applyInArrow(find_cell_edges, "a long, b long")
    )


def _cells(nodes: DataFrame, radius: int, max_cell_variants: int) -> DataFrame:
    """Return one row per fingerprint and cell that its Hamming ball overlaps, with the number of prefix bits flipped."""
    cells_needed = int(
        nodes.count()
        * _hamming_ball_size(_BITS, radius)
        / (max_cell_variants * _CELL_FILL)
    )
    step_bits, free_bits = max(_MIN_CELL_BITS, cells_needed.bit_length()), _BITS
    cell_rows = nodes.withColumns({"cell": F.lit(0).cast("long"), "flips": F.lit(0)})
    finalized_dfs = []
    while True:
        free_bits -= step_bits
        cell_rows = _extend_cells(cell_rows, step_bits, free_bits, radius)
        variant_count = F.get(
            F.lit(
                [
                    _hamming_ball_size(free_bits, radius - flips)
                    for flips in range(radius + 1)
                ]
            ),
            F.col("flips"),
        )
        cell_sizes = cell_rows.groupBy("cell").agg(
            F.sum(variant_count).alias("variants")
        )
        oversized_cells = measure(
            cell_sizes.where(F.col("variants") > max_cell_variants).select("cell")
        )
        # A cell with no free bits is a single variant, so its fingerprint count is bounded by the ball size.
        if not oversized_cells.rows or not free_bits:
            return reduce(DataFrame.unionByName, [*finalized_dfs, cell_rows])
        finalized_dfs.append(join_lookup(cell_rows, oversized_cells, ["cell"], "anti"))
        cell_rows = pin_columnar(
            join_lookup(cell_rows, oversized_cells, ["cell"], "semi")
        )
        step_bits = min(_SPLIT_BITS, free_bits)


def _extend_cells(
    cell_rows: DataFrame, num_bits: int, free_bits: int, radius: int
) -> DataFrame:
    """Extend each cell prefix by the fingerprint's next ``num_bits``, emitting every variant within the remaining radius."""
    masks = F.from_json(
        F.lit(str(_hamming_ball_masks(num_bits, radius).view(np.int64).tolist())),
        "array<long>",
    )
    mask_count = F.get(
        F.lit(
            [
                _hamming_ball_size(num_bits, radius - flips)
                for flips in range(radius + 1)
            ]
        ),
        F.col("flips"),
    )
    next_bits = F.shiftrightunsigned("fingerprint", free_bits).bitwiseAND(
        2**num_bits - 1
    )
    return cell_rows.withColumn(
        "mask", F.explode(F.slice(masks, 1, mask_count))
    ).select(
        "node",
        "fingerprint",
        F.lit(free_bits).alias("free_bits"),
        F.shiftleft("cell", num_bits)
        .bitwiseOR(next_bits.bitwiseXOR(F.col("mask")))
        .alias("cell"),
        (F.col("flips") + F.bit_count("mask")).alias("flips"),
    )


def _link_colliding_variants(
    cell: pa.Table, free_bits: int, radius: int, max_distance: int
) -> pa.Table:
    """Enumerate a cell's variants and link the fingerprints that share one.

    Fingerprints that share a variant are paired only with the one nearest to it. This preserves connectivity:
    a matching pair has a variant at its midpoint, and any fingerprint nearer to that variant matches both.
    """
    fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
    prefix_flips = cell["flips"].to_numpy()
    # All variants in a cell share a prefix, so only the suffix (the free bits) is compared.
    suffixes = fingerprints & np.uint64(2**free_bits - 1)
    ball_masks = _hamming_ball_masks(free_bits, radius)
    rows_and_masks = [
        (
            np.flatnonzero(prefix_flips == n),
            ball_masks[: _hamming_ball_size(free_bits, radius - n)],
        )
        for n in range(radius + 1)
    ]
    variants = np.concatenate(
        [(suffixes[rows, None] ^ masks).ravel() for rows, masks in rows_and_masks]
    )
    source_rows = np.concatenate(
        [np.repeat(rows.astype(np.int32), len(masks)) for rows, masks in rows_and_masks]
    )

    order = np.argsort(variants)
    same_as_next = np.diff(variants[order]) == 0
    collisions = order[np.append(same_as_next, False) | np.append(False, same_as_next)]
    distances = prefix_flips[source_rows[collisions]] + np.bitwise_count(
        variants[collisions] ^ suffixes[source_rows[collisions]]
    )
    collisions = collisions[np.lexsort((distances, variants[collisions]))]
    member_rows = source_rows[collisions].astype(np.int64)
    group_starts = run_starts(variants[collisions])
    nearest_rows = np.repeat(
        member_rows[group_starts], np.diff(group_starts, append=len(member_rows))
    )

    left, right = np.divmod(
        np.unique(member_rows * len(fingerprints) + nearest_rows), len(fingerprints)
    )
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    node_ids = cell["node"].to_numpy()
    return pa.table(
        list(reduce_to_star_edges(node_ids[left[is_match]], node_ids[right[is_match]])),
        names=["a", "b"],
    )


def _hamming_ball_masks(num_bits: int, radius: int) -> np.ndarray:
    """Return all masks of width ``num_bits`` with at most ``radius`` bits set, in ascending popcount order."""
    single_bit_masks = np.uint64(1) << np.arange(num_bits, dtype=np.uint64)
    masks_by_popcount = [np.zeros(1, np.uint64)]
    for _ in range(radius):
        previous_masks = masks_by_popcount[-1][:, None]
        masks_by_popcount.append(
            (previous_masks | single_bit_masks)[single_bit_masks > previous_masks]
        )
    return np.concatenate(masks_by_popcount)


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, flips) for flips in range(radius + 1))
