"""Salted join for skewed keys such as digests and fingerprints, where one key may account for most rows."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.settings import MIN_SLICE_ROWS, get_shuffle_partitions

_SAMPLES_PER_PART = 32
# Caps the number of salted keys and replicated lookup rows.
_MAX_PARTS = 2_000


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size with one row per key; ``how`` is ``inner`` or ``left``.

    Rows with a hot key are salted by a hash of ``salt_by``, and the lookup row is replicated for each
    salt. A key gets only as many salt buckets as its row count requires, so lookup rows may be large.
    ``df`` is sampled first, so it should be materialized. Sampling does not affect the result.
    """
    salt_count = estimate_salt_counts(df, join_key, salt_by)
    salted_df = df.withColumn("_part", F.pmod(F.hash(salt_by), salt_count))
    replicated_lookup = lookup.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_lookup, [join_key, "_part"], how).drop("_part")


def estimate_salt_counts(df: DataFrame, join_key: str, salt_by: str) -> Column:
    """Estimate how many salt buckets of half an average shuffle partition each row's key needs; 1 except for hot keys."""
    spark = df.sparkSession
    rows_per_bucket = max(
        MIN_SLICE_ROWS.get(spark),
        df.count() // min(2 * get_shuffle_partitions(spark), _MAX_PARTS),
    )
    sample_interval = max(1, rows_per_bucket // _SAMPLES_PER_PART)
    key_hash = F.xxhash64(join_key)
    sample = df.where(
        F.pmod(F.xxhash64(salt_by, join_key), F.lit(sample_interval)) == 0
    )
    salt_counts = sample.groupBy(key_hash.alias("key")).agg(
        F.ceil(F.count("*") * sample_interval / rows_per_bucket).alias("value")
    )
    hot_keys_json = json.dumps(
        [row.asDict() for row in salt_counts.where("value > 1").collect()]
    )
    salt_count_map = F.map_from_entries(
        F.from_json(F.lit(hot_keys_json), "array<struct<key:bigint,value:int>>")
    )
    return F.coalesce(F.try_element_at(salt_count_map, key_hash), F.lit(1))
