"""Exact substring deduplication of a corpus using sharded run-length indexes.

A *window* is the minimum-length substring starting at a given byte. A corpus is too large for a single
index, so text is sharded such that identical windows are always co-located:

1. Identical windows have the same anchor (see ``anchors``), so a window with a unique anchor cannot repeat.
2. Each remaining anchor picks one text range in which it occurs as its partition key (``home``). Adjacent
   windows of a duplicate pick the same key and are shuffled together as one passage.
3. Each task indexes the highly repetitive passages of a subset of keys and marks every window that
   also occurs at an earlier position (see ``run_index``).

A skewed key with more text than fits in a shard is split into parts. Each part marks its local duplicates,
and the unmarked windows are reprocessed with longer anchors until no key needs splitting.
Hashes are used only for partitioning. Matches compare actual bytes, and no duplicate is missed.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.anchors import find_anchors
from wattledger.llm.arrays import find_true_runs
from wattledger.llm.corpus import deduplicate_by_id, to_utf8_bytes
from wattledger.llm.run_index import RunIndex
from wattledger.operators.checkpoints import (
    materialize_and_clean_shuffles,
    pin_columnar,
)
from wattledger.operators.joins import join_lookup

# Passages are split at multiples of this to bound the suffix sort depth and the number of index traversal steps.
_PASSAGE_WINDOWS = 1024
# Very long texts are split into overlapping chunks, since each passage is extracted from a copy of its chunk.
_PIECE_WINDOWS = 2**17
_SPAN_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("text", pa.binary()),
    ]
)


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove each UTF-8 byte covered by a substring of ``min_bytes`` that also occurs earlier in the corpus.

    Occurrences are ordered by doc_id, then by start offset. Matches may overlap, never cross documents,
    and are computed on the original input. Returns doc_id, n_bytes, ``removed`` (merged spans as start
    and exclusive end) and ``kept`` (the remaining bytes, which may contain partial characters).

    Null text is treated as empty. IDs are handled by ``deduplicate_by_id``, other columns are ignored, and
    empty input returns no rows. ``shard_bytes`` controls index size and does not affect the result.
    """
    if min_bytes < 1 or shard_bytes < 4 * min_bytes:
        raise ValueError(
            "min_bytes must be positive, and a shard must hold four such strings."
        )
    texts = deduplicate_by_id(documents).select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    )
    removed_spans = F.coalesce(
        "removed", F.array().cast("array<struct<start:int,end:int>>")
    )
    return (
        join_lookup(
            texts,
            _merge_overlapping_spans(_marks(texts, min_bytes, shard_bytes)),
            ["doc_id"],
        )
        .withColumns(
            {"n_bytes": F.length("text").cast("long"), "removed": removed_spans}
        )
        .select(
            "doc_id",
            "n_bytes",
            "removed",
            _remove_spans(F.col("text"), F.col("removed")).alias("kept"),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_gaps(full_text: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0))
        ends = F.array_append(spans["start"], F.length(full_text))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(full_text, start + 1, end - start).cast(
                "string"
            ),
        )

    # Pass the text as a lambda argument so it is copied out of the row once instead of once per gap.
    return F.array_join(F.transform(F.array(text), extract_gaps)[0], "").cast("binary")


def _marks(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return possibly overlapping byte ranges (doc_id, start, end) that cover exactly the repeated windows."""
    repeated_spans = []
    chunks = (
        texts.where(F.length("text") >= window)
        .withColumn(
            "origin",
            F.expr(f"explode(sequence(0, length(text) - {window}, {_PIECE_WINDOWS}))"),
        )
        .withColumn(
            "text", F.expr(f"substr(text, origin + 1, {_PIECE_WINDOWS + window - 1})")
        )
    )

    def find_repeats(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        return _find_shard_repeats(
            shard.sort_by([("doc_id", "ascending"), ("start", "ascending")]),
            window,
            key[1].is_valid,
        )

    for iteration in count():
        num_candidates = max(1, (2 * window // 3) >> (2 * iteration))
        anchors = pin_columnar(
            find_anchors(chunks, window, window - num_candidates + 1, _PASSAGE_WINDOWS)
        )
        passages = materialize_and_clean_shuffles(
            _find_candidate_passages(
                anchors, window, home_windows=shard_bytes // (2 * window)
            )
        )
        passage_texts = chunks.join(
            _assign_shards(passages, shard_bytes, iteration), ["doc_id", "origin"]
        ).selectExpr(
            "shard",
            "part",
            "doc_id",
            "start",
            "substr(text, start - origin + 1, bytes) as text",
        )
        shards = passage_texts.groupBy("shard", "part")
        spans = materialize_and_clean_shuffles(
            shards.applyInArrow(
                find_repeats, "doc_id long, start int, end int, text binary"
            )
        )
        repeated_spans.append(spans.where("text is null").drop("text"))
        chunks = spans.where("text is not null").selectExpr(
            "doc_id", "text", "start as origin"
        )
        if not chunks.count():
            break
    return reduce(DataFrame.union, repeated_spans)


def _find_candidate_passages(
    anchors: DataFrame, window: int, home_windows: int
) -> DataFrame:
    """Find windows with non-unique anchors and merge adjacent ones with the same ``home`` key into passages."""
    home_key = F.expr(f"shiftright(xxhash64(doc_id), 1) + start div {home_windows}")
    anchor_keys = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), F.min(home_key).alias("home")
    )
    # Materialize first so that both sides of the join are shuffled and Spark can split skewed anchor partitions.
    anchor_keys = materialize_and_clean_shuffles(
        anchor_keys.where("total > 1").drop("total")
    )
    group_cols = ["doc_id", "origin", "home", "block"]
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        anchors.join(anchor_keys, "anchor")
        .withColumn("block", F.expr(f"start div {_PASSAGE_WINDOWS}"))
        .withColumn(
            "skipped",
            F.col("start")
            - F.coalesce(F.sum("windows").over(preceding_rows), F.lit(0)),
        )
        .groupBy(*group_cols, "skipped")
        .agg(
            F.min("start").alias("start"),
            (F.sum("windows") + window - 1).cast("int").alias("bytes"),
        )
        .drop("block", "skipped")
    )


def _assign_shards(passages: DataFrame, shard_bytes: int, seed: int) -> DataFrame:
    """Hash small ``home`` groups into shared shards (null ``part``). Salt skewed ones into parts of their own shard."""
    # Hash partitioning is uneven, so size shared shards to be half full on average.
    num_shards = 1 + 2 * (passages.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes
    part_counts = passages.groupBy("home").agg(
        F.ceil(F.sum("bytes") / shard_bytes).alias("parts")
    )
    shared_shard = F.pmod(F.xxhash64("home"), F.lit(num_shards))
    return join_lookup(passages, part_counts.where("parts > 1"), ["home"]).withColumns(
        {
            "shard": F.when(F.col("parts").isNull(), shared_shard).otherwise(
                F.col("home")
            ),
            "part": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), F.col("parts")),
        }
    )


def _find_shard_repeats(shard: pa.Table, window: int, is_split: bool) -> pa.Table:
    """Return repeated spans of passages sorted in corpus order, plus unresolved spans with text for a split shard."""
    index = RunIndex.of(shard["text"].to_pylist())
    row_starts = index.terminators - pc.binary_length(shard["text"]).to_numpy()

    def build_spans(window_mask: np.ndarray, with_text: bool) -> pa.Table:
        starts, ends = find_true_runs(window_mask)
        row_idx = np.searchsorted(row_starts, starts, side="right") - 1
        starts, ends, rows = (
            starts - row_starts[row_idx],
            ends - row_starts[row_idx] + window - 1,
            shard.take(row_idx),
        )
        texts = [None] * len(row_idx)
        if with_text:
            texts = [
                text[start:end]
                for text, start, end in zip(
                    rows["text"].to_pylist(), starts, ends, strict=True
                )
            ]
        offsets = rows["start"].to_numpy()
        return pa.table(
            [rows["doc_id"], offsets + starts, offsets + ends, texts],
            schema=_SPAN_SCHEMA,
        )

    is_repeat = index.starts_earlier(window)
    if not is_split:
        return build_spans(is_repeat, with_text=False)
    is_window = np.arange(len(is_repeat)) + window <= np.repeat(
        index.terminators, index.terminators - row_starts + 1
    )
    return pa.concat_tables(
        [
            build_spans(is_repeat, with_text=False),
            build_spans(is_window & ~is_repeat, with_text=True),
        ]
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )
