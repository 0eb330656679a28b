"""Shared helpers for reading streaming sources and starting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattledger.settings import create_session_with_overrides


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Recursively read the Parquet files under ``source_dir`` as a stream.

    ``state_partitions`` sets the number of state store partitions for stateful queries and defaults to the
    session's shuffle partitions. Each partition writes files in every micro-batch, so use only a few for
    totals, whose state grows only with the date range.
    """
    session = (
        create_session_with_overrides(
            spark, {"spark.sql.shuffle.partitions": state_partitions}
        )
        if state_partitions
        else spark
    )
    reader = session.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_dir`` and resumes from it on restart.

    ``every`` is a trigger interval such as ``"5 minutes"``. If None, the query processes all available data and stops.
    """
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_dir).start()
