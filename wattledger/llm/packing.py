"""Pack documents into training sequences using lexical retrieval (after Staniszewski et al., 2023).

Each context window starts with a seed document and is filled with its top unused BM25 neighbours.
The neighbour that overflows the window is split at the boundary and seeds the next window. Neighbours
are retrieved from the whole corpus. A corpus that fits in one index shard is packed by a single task
as one chain of windows; a larger corpus is packed as many chains that each search all shards. Windows
left partially filled at the end are concatenated, so only one sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import concat_ranges
from wattledger.llm.chains import Chains
from wattledger.llm.corpus_index import CorpusIndex, read_shards
from wattledger.llm.retrieval import CorpusStatistics, IndexShard
from wattledger.llm.tokens import Vocabulary, to_valid_utf8

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    eos_id: int = 0,
    query_terms: int = 32,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Split each document's token ids, followed by ``eos_id``, into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start (within the document), length, doc_tokens, sequence_id,
    offset (within the sequence) and ids (32-bit little-endian). Every token is in exactly one piece.

    Null or empty text yields only the EOS token. Each row is a separate document, even if it is a
    duplicate or has no doc_id. Score ties are broken by smallest doc_id, and when a seed has no neighbours
    left, the next unused document becomes the seed. Other columns are ignored; empty input returns no rows.
    """
    if min(window, query_terms, shard_bytes) < 1:
        raise ValueError("window, query_terms and shard_bytes must be positive.")
    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8().alias("text")
    )
    stats = CorpusStatistics.of(texts)
    stats_bc = documents.sparkSession.sparkContext.broadcast(vars(stats))
    if stats.size_bytes > shard_bytes:
        return _pack_shards(
            CorpusIndex(texts, stats_bc, vocabulary, query_terms, shard_bytes),
            window,
            eos_id,
        )

    def pack_single_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = list(vocabulary.encode(shard["text"]))
        sizes = [len(document) + 1 for document in ids]
        index = IndexShard(shard["text"], CorpusStatistics(**stats_bc.value))
        order = _order_documents(sizes, index, window, query_terms)
        eos = np.array([eos_id], _TOKEN_ID_DTYPE)
        tokens = np.concatenate(
            [part for doc_number in order for part in (ids[doc_number], eos)],
            dtype=_TOKEN_ID_DTYPE,
        )
        sizes = np.take(sizes, order)
        return _split_into_pieces(
            tokens,
            shard["doc_id"].take(order),
            sizes,
            window,
            sizes,
            0 * sizes,
            np.cumsum(sizes) - sizes,
        )

    return texts.groupBy(F.lit(True)).applyInArrow(pack_single_shard, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``window`` and the doc_id and length of each piece."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        window * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", padded)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id as doc_ids", "pieces.length as lengths"
    )


def _pack_shards(index: CorpusIndex, window: int, eos_id: int) -> DataFrame:
    """Assign documents from all shards to chains, then split them into pieces without shuffling their token ids."""
    chains = Chains(index, window)
    tail_lengths = chains.lengths % window
    layout = (
        chains.chain,
        chains.position,
        chains.lengths - tail_lengths,
        np.cumsum(tail_lengths) - tail_lengths,
    )
    layout_bc = index.shards.sparkSession.sparkContext.broadcast(layout)
    doc_numbers_bc = index.numbers

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_chains, doc_positions, aligned_lengths, tail_starts = layout_bc.value
        for doc_numbers, shard in read_shards(batches, doc_numbers_bc):
            chain, position, sizes = (
                doc_chains[doc_numbers],
                doc_positions[doc_numbers],
                shard["sizes"].astype(np.int64),
            )
            tokens = np.insert(
                shard["ids"].astype(_TOKEN_ID_DTYPE), np.cumsum(sizes - 1), eos_id
            )
            # Tokens past each chain's last full window are concatenated into one extra chain.
            head = np.clip(aligned_lengths[chain] - position, 0, sizes)
            tail_spans = (
                sizes - head,
                np.full(len(sizes), len(aligned_lengths)),
                tail_starts[chain] + position + head - aligned_lengths[chain],
            )
            spans = (
                np.column_stack(pair).ravel()
                for pair in zip((head, chain, position), tail_spans, strict=True)
            )
            yield from _split_into_pieces(
                tokens, shard["doc_ids"], sizes, window, *spans
            ).to_batches()

    return index.shards.select("shard", "doc_ids", "sizes", "ids").mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def _order_documents(
    sizes: Sequence[int], index: IndexShard, window: int, query_terms: int
) -> list[int]:
    """Return the order in which to concatenate a shard's documents."""
    unused = np.ones(len(sizes), bool)
    unused_seeds = (
        doc_number for doc_number in range(len(sizes)) if unused[doc_number]
    )
    order, packed_tokens, neighbours = [], 0, iter(())
    for _ in sizes:
        neighbour = next(neighbours, None)
        doc_number = next(unused_seeds) if neighbour is None else neighbour
        unused[doc_number] = False
        order.append(doc_number)
        if neighbour is None or packed_tokens % window + sizes[doc_number] >= window:
            neighbours = index.neighbours(doc_number, unused, query_terms)
        packed_tokens += sizes[doc_number]
    return order


def _split_into_pieces(
    tokens: np.ndarray,
    doc_ids: pa.Array | pa.ChunkedArray,
    sizes: np.ndarray,
    window: int,
    span_lengths: np.ndarray,
    chain_ids: np.ndarray,
    positions: np.ndarray,
) -> pa.Table:
    """Split concatenated token ids into pieces at every span or window boundary.

    A span is a contiguous slice of ``tokens`` within one document. ``span_lengths``, ``chain_ids`` and
    ``positions`` give each span's length, target chain and position in that chain.
    """
    piece_counts = np.where(
        span_lengths > 0, (positions % window + span_lengths - 1) // window + 1, 0
    )
    span_idx = np.arange(len(span_lengths)).repeat(piece_counts)
    window_idx = concat_ranges(positions // window, piece_counts)
    chain_offsets = np.maximum(window_idx * window, positions[span_idx])
    starts = (np.cumsum(span_lengths) - span_lengths - positions)[
        span_idx
    ] + chain_offsets
    document_starts = np.cumsum(sizes) - sizes
    doc_idx = np.searchsorted(document_starts, starts, side="right") - 1
    bounds = np.append(starts, len(tokens))
    buffers = [
        None,
        pa.py_buffer((bounds * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - document_starts[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": sizes[doc_idx],
            "sequence_id": (chain_ids[span_idx] << 32) + window_idx,
            "offset": chain_offsets % window,
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
