"""Shared helpers for reading corpus tables, deduplicating by id and handling null text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def string_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return string_or_empty(column).cast("binary")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``id_col`` and keep the row with the greatest ``content`` for each id.

    Only the id column is shuffled unless there are duplicates.
    """
    non_null_df = df.where(F.col(id_col).isNotNull())
    max_rows_per_id = non_null_df.groupBy(id_col).count().agg(F.max("count")).first()[0]
    if (max_rows_per_id or 0) <= 1:
        return non_null_df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(content, F.to_json(row)))
    return non_null_df.groupBy(id_col).agg(max_row.alias("kept")).select("kept.*")
