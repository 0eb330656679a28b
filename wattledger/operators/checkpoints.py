"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wattledger.settings import create_session_with_overrides
from wattledger.sources import filesystem

# Delete a query's shuffle files as soon as it finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """A checkpointed DataFrame and the statistics collected while writing it."""

    table: DataFrame
    rows: int
    column_bytes: dict[str, int]
    metrics: dict[str, Any]

    @property
    def size_bytes(self) -> int:
        return sum(self.column_bytes.values())

    def select(self, *columns: str) -> MeasuredCheckpoint:
        column_bytes = {column: self.column_bytes[column] for column in columns}
        return MeasuredCheckpoint(
            self.table.select(*columns), self.rows, column_bytes, self.metrics
        )


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``, or else its context's checkpoint folder.

    Only a local session may have neither; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="wattledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it on exit."""
    folder = scratch_folder(spark, purpose)
    filesystem.make_dirs(spark, folder)
    try:
        yield folder
    finally:
        fs, path = filesystem.resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def pin_columnar(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so readers of a wide table benefit from column pruning."""
    folder = scratch_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Like ``pin_columnar``, but also delete the upstream shuffle files from the executors immediately.

    Otherwise Spark keeps shuffle files until their last reference is garbage collected.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "table")
    cleanup_session = create_session_with_overrides(spark, SHUFFLE_CLEANUP_CONF)
    # A union runs in the session of its left side.
    cleanup_session.createDataFrame([], df.schema).limit(0).union(df).write.parquet(
        folder
    )
    return spark.read.schema(df.schema).parquet(folder)


def measure(df: DataFrame, **metrics: Column) -> MeasuredCheckpoint:
    """Checkpoint ``df`` and collect its row count, estimated size and ``metrics`` in the same pass."""
    size_exprs = {
        field.name: _size_expression(f"`{field.name}`", field.dataType)
        for field in df.schema
    }
    observation = Observation()
    checkpoint_df = materialize(
        df.observe(
            observation,
            F.expr("count(*) as _rows"),
            *[
                F.expr(f"sum({size_expr}) as `_bytes_{name}`")
                for name, size_expr in size_exprs.items()
            ],
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    stats = observation.get
    column_bytes = {name: stats[f"_bytes_{name}"] or 0 for name in size_exprs}
    return MeasuredCheckpoint(
        checkpoint_df,
        stats["_rows"],
        column_bytes,
        {name: stats[name] for name in metrics},
    )


def _size_expression(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size in a row: an 8-byte slot plus any variable-length content."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *[
                    _size_expression(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ],
            ]
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return f"8L + coalesce(octet_length(string({expr})), 0)"
    return "8"
