"""Tables partitioned into ``bucket=N`` directories, so jobs read and rewrite only the affected buckets.

A new table version stores only its changed buckets, plus a manifest that references the unchanged
buckets in earlier versions. An unpartitioned directory or a single file is read in full.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wattledger.sources import filesystem

_BUCKET_COLUMN = "bucket"
_CARRIED = "_CARRIED"


def list_data_dirs(
    spark: SparkSession, table_dir: str, buckets: Collection[int] | None = None
) -> list[str]:
    """List a table's data directories, optionally pruned to ``buckets``."""
    bucket_dirs = [
        f"{table_dir}/{name}"
        for name in filesystem.list_child_names(spark, table_dir, f"{_BUCKET_COLUMN}=*")
    ]
    if filesystem.exists(spark, f"{table_dir}/{_CARRIED}"):
        manifest_entries = filesystem.read_text(
            spark, f"{table_dir}/{_CARRIED}"
        ).splitlines()
        bucket_dirs += [
            filesystem.normalize_path(spark, f"{table_dir}/{entry}")
            for entry in manifest_entries
        ]
    return (
        [
            path
            for path in bucket_dirs
            if buckets is None or parse_bucket_id(path) in buckets
        ]
        if bucket_dirs
        else [table_dir]
    )


def parse_bucket_id(path: str) -> int:
    return int(path.rpartition("=")[2])


def has_unbucketed_files(spark: SparkSession, table_dir: str) -> bool:
    """Return whether the table has Parquet files outside its bucket directories."""
    return filesystem.get_last_child_name(spark, table_dir, "*.parquet") is not None


def write_buckets(
    df: DataFrame, bucket_expr: Column, table_dir: str, sort_columns: Sequence[str] = ()
) -> None:
    """Append rows to their buckets, sorted within each file. Rebalancing splits large buckets across tasks."""
    rebalanced = (
        df.withColumn(_BUCKET_COLUMN, bucket_expr)
        .hint("rebalance", _BUCKET_COLUMN)
        .sortWithinPartitions(_BUCKET_COLUMN, *sort_columns)
    )
    rebalanced.write.parquet(
        table_dir, mode="append", partitionBy=_BUCKET_COLUMN, compression="zstd"
    )
    if list_data_dirs(df.sparkSession, table_dir) == [table_dir]:
        # An empty partitioned write produces no data files, so write one for schema inference.
        df.limit(0).write.parquet(f"{table_dir}/{_BUCKET_COLUMN}=0")


def link_unchanged_buckets(
    spark: SparkSession, old_dir: str, new_dir: str, replaced_buckets: Collection[int]
) -> None:
    """Write a manifest in ``new_dir`` that references every bucket of ``old_dir`` except ``replaced_buckets``."""
    unchanged_dirs = [
        filesystem.normalize_path(spark, path)
        for path in list_data_dirs(spark, old_dir)
        if parse_bucket_id(path) not in replaced_buckets
    ]
    lines = [
        f"{posixpath.relpath(path, filesystem.normalize_path(spark, new_dir))}\n"
        for path in unchanged_dirs
    ]
    filesystem.write_text(spark, f"{new_dir}/{_CARRIED}", "".join(lines))
