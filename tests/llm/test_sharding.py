import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support.plans import assert_no_cross_join_or_python_udf
from wattledger.llm.sharding import assign_shards, write_shards

SCHEMA = "key string, id long, bytes long"


def shard_records(df, num_shards):
    return assign_shards(df, F.col("key"), F.col("id"), F.col("bytes"), num_shards)


def assert_contiguous_slots(rows):
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot)
        for shard, count in Counter(row.shard for row in rows).items()
        for slot in range(count)
    }


def test_shards_are_sorted_and_balanced_despite_hot_key(spark):
    rng = random.Random(1)
    records = [
        ("k5" if n % 3 == 0 else f"k{n // 5}", n, rng.choice([1, 10, 300]))
        for n in range(12_000)
    ]
    result_df = shard_records(table(spark, records, SCHEMA), 5)
    assert_no_cross_join_or_python_udf(result_df)
    rows = sorted(result_df.collect(), key=lambda row: (row.shard, row.slot))

    assert [row[:3] for row in rows] == sorted(records)
    assert_contiguous_slots(rows)
    sizes = [sum(row.bytes for row in rows if row.shard == shard) for shard in range(5)]
    assert max(sizes) < 1.05 * min(sizes)
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert [key for key, count in shards_per_key.items() if count > 1] == ["k5"]


def test_edge_case_records_get_slots_and_round_trip_through_parquet(spark, tmp_path):
    records = [
        (None, None, None),
        ("a", None, 0),
        ("b", 1, 10**12),
        (None, 2, -4),
        *[("c", 3, 10**11)] * 20,
    ]
    result_df = shard_records(
        table(spark, records, SCHEMA, clash="shard slot range place size record"), 3
    )
    write_shards(result_df, str(tmp_path / "shards"), slots_per_part=8)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert Counter(row[:3] for row in rows) == Counter(records)
    assert {row.place for row in rows} == {"other"}
    assert_contiguous_slots(rows)


def test_empty_input_returns_no_rows(spark):
    assert shard_records(table(spark, [], SCHEMA), 8).count() == 0
