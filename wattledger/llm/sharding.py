"""Sharding by sampled splitters, in built-in functions only.

Keys are sampled in proportion to the size of their records, and the sample's quantiles cut the key
space into many more ranges than there are shards. The ranges are then weighed exactly; one that is
overfull is sampled again and subdivided. A shard is a run of neighbouring ranges. Tasks work on
ranges, so no task ever holds a whole shard, and the splitters are literals in the plan, so a task
that is run again puts every record where it was before.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, count, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wattledger.operators.checkpoints import pin_columnar
from wattledger.settings import get_shuffle_partitions

_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 12
# Bounds the splitters and, with the samples per range, the sample.
_MAX_RANGES = 50_000
# A range is subdivided if it is this many times the intended size.
_OVERFULL = 3
# A shard ends inside a key only if the ranges of that key outweigh this share of a shard.
_UNSPLIT_SHARE = 0.05


def assign_shards(
    records: DataFrame,
    key: Column,
    tiebreak: Column,
    size: Column,
    shards: int,
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard), so that shards are near equal in size.

    Shards and slots follow the order of (``key``, ``tiebreak``), nulls first. Records with the same
    key stay in one shard unless they come near a twentieth of it, and those that are equal in both
    always do. A size that is null or below 1 counts as 1. Columns named shard or slot are replaced
    and all others kept. With few or very large records some shards may be empty, and with none all are.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    kept = [f"`{name}`" for name in records.drop("shard", "slot").columns]
    keyed = records.select(
        F.struct(key.alias("key"), tiebreak.alias("tiebreak")).alias("place"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.struct(*kept).alias("record"),
    )
    wanted = max(
        shards * ranges_per_shard,
        _RANGES_PER_TASK * get_shuffle_partitions(records.sparkSession),
    )
    splitters, loads = _choose_splitters(
        pin_columnar(keyed.drop("record")), max(shards, min(wanted, _MAX_RANGES))
    )

    placements = _literal_array(
        _assign_ranges_to_shards(splitters, loads, shards),
        "struct<shard:int,slot:bigint>",
    )
    placement = F.get(placements, F.col("range"))
    position = F.row_number().over(Window.partitionBy("range").orderBy("place")) - 1
    return _with_range_index(keyed, splitters).select(
        "record.*",
        placement["shard"].alias("shard"),
        (placement["slot"] + position).alias("slot"),
    )


def write_shards(
    sharded: DataFrame, folder: str, slots_per_part: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` as ``shard=S/part=P`` folders of Parquet, each in slot order."""
    parts = sharded.withColumn(
        "part", F.expr(f"slot div {slots_per_part}")
    ).repartition("shard", "part")
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(folder)


@dataclass(frozen=True)
class _RangeLoad:
    rows: int = 0
    size: int = 0
    # The size without the largest record, which no splitter can divide.
    divisible: int = 0


def _choose_splitters(
    keys: DataFrame, ranges: int
) -> tuple[list[str], list[_RangeLoad]]:
    """Ascending splitters as JSON, and the exact load of each range, starting from one range that holds all."""
    splitters: list[str] = []
    loads = _measure_range_loads(keys, splitters)
    intended = loads[0].size / ranges
    excess = math.inf
    for attempt in count():
        overfull = [
            number
            for number, load in enumerate(loads)
            if load.divisible > _OVERFULL * intended
        ]
        # What a further sample does not make smaller is records that are equal in key and tiebreak.
        previous = excess
        excess = sum(loads[number].divisible for number in overfull)
        if not 0 < excess < previous - intended:
            break
        samples = _sample_ranges(
            _with_range_index(keys, splitters),
            overfull,
            intended / _SAMPLES_PER_RANGE,
            attempt,
        )
        parts = [
            [*_choose_quantile_splitters(samples[n], intended), *splitters[n : n + 1]]
            for n in range(len(loads))
        ]
        splitters = list(chain.from_iterable(parts))
        loads = _measure_range_loads(keys, splitters)
    return splitters, loads


def _measure_range_loads(keys: DataFrame, splitters: Sequence[str]) -> list[_RangeLoad]:
    figures = F.count("*"), F.sum("size"), F.sum("size") - F.max("size")
    loads = {
        row[0]: _RangeLoad(*row[1:])
        for row in _with_range_index(keys, splitters)
        .groupBy("range")
        .agg(*figures)
        .collect()
    }
    return [loads.get(number, _RangeLoad()) for number in range(len(splitters) + 1)]


def _sample_ranges(
    ranged: DataFrame, ranges: Sequence[int], step: float, seed: int
) -> dict[int, list[Row]]:
    """About one record per ``step`` of size from the given ranges, in order, with the size that each stands for."""
    samples = defaultdict(list)
    draw = F.shiftrightunsigned(F.xxhash64("place", F.lit(seed)), 11) / 2.0**53
    drawn = (
        ranged.where(
            F.expr(f"range in ({', '.join(map(str, ranges))})")
            & (draw * step < F.col("size"))
        )
        .groupBy("range", "place")
        .agg(F.sum(F.greatest(F.col("size"), F.lit(step))).alias("weight"))
        .repartition(1)
        .sortWithinPartitions("place")
    )
    places = [
        F.to_json("place").alias("at_record"),
        F.to_json(F.struct("place.key")).alias("at_key"),
    ]
    for row in drawn.select("range", "weight", *places).collect():
        samples[row["range"]].append(row)
    return samples


def _choose_quantile_splitters(sample: Sequence[Row], intended: float) -> list[str]:
    """Splitters that cut a range into parts of the intended size: before a key, or inside one that fills a part."""
    splitters = []
    in_part = 0.0
    in_key = 0.0
    key = None
    for row in sample:
        if row.at_key != key:
            if key is not None and in_part + row.weight > intended:
                splitters.append(row.at_key)
                in_part = 0.0
            key, in_key = row.at_key, 0.0
        elif in_key + row.weight > (_OVERFULL - 1) * intended:
            splitters.append(row.at_record)
            in_part = in_key = 0.0
        in_part += row.weight
        in_key += row.weight
    return splitters


def _assign_ranges_to_shards(
    splitters: Sequence[str], loads: Sequence[_RangeLoad], shards: int
) -> list[str]:
    """For each range, as JSON, its shard and its first slot there. Ranges go where the middle of their block falls."""
    total = max(1, sum(load.size for load in loads))
    between_keys = [
        number
        for number, splitter in enumerate(splitters, 1)
        if "tiebreak" not in json.loads(splitter)
    ]
    blocks = []
    for first, last in pairwise([0, *between_keys, len(loads)]):
        is_light = (
            sum(load.size for load in loads[first:last])
            <= _UNSPLIT_SHARE * total / shards
        )
        blocks += (
            [loads[first:last]] if is_light else [[load] for load in loads[first:last]]
        )

    placements = []
    size_before = 0
    filled = [0] * shards
    for block in blocks:
        size = sum(load.size for load in block)
        shard = min(shards - 1, (2 * size_before + size) * shards // (2 * total))
        size_before += size
        for load in block:
            placements.append(json.dumps({"shard": shard, "slot": filled[shard]}))
            filled[shard] += load.rows
    return placements


def _with_range_index(keyed: DataFrame, splitters: Sequence[str]) -> DataFrame:
    """Add the number of splitters at or before each record: a binary search with one projection per level."""
    place_type = dict(keyed.dtypes)["place"]
    searched = keyed.withColumn("range", F.lit(0))
    for level in reversed(range(len(splitters).bit_length())):
        pivots = _literal_array(splitters[2**level - 1 :: 2 ** (level + 1)], place_type)
        is_past = F.get(pivots, F.col("range")) <= F.col("place").cast(place_type)
        searched = searched.withColumn(
            "range", 2 * F.col("range") + F.when(is_past, 1).otherwise(0)
        )
    # A filter on the range would be pushed below the search and repeat each level in the next; a generator stops it.
    return searched.withColumn("range", F.explode(F.array("range")))


def _literal_array(json_values: Sequence[str], element_type: str) -> Column:
    return F.from_json(F.lit(f"[{','.join(json_values)}]"), f"array<{element_type}>")
