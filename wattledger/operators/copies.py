"""Collapse rows that are duplicated often enough to overload a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.sampling import Sample
from wattledger.settings import get_shuffle_partitions

# A row is frequent if it occurs this often in the sample, equivalent to about 1/16 of one task's rows.
_MIN_SAMPLE_OCCURRENCES = 16
_SAMPLE_ROWS_PER_TASK = 256


def collapse_frequent_duplicates(
    df: DataFrame, id_col: str, weight_col: str, sample: Sample | None = None
) -> DataFrame:
    """Collapse each frequently duplicated row into one row, with its count in ``weight_col``.

    Rows with the same ``id_col`` must be exact duplicates. Infrequent duplicates remain separate rows
    with weight 1, so only frequent ones are aggregated and usually no shuffle is needed.
    """
    sample_df = (sample or Sample.whole(df.select(id_col))).draw(
        _SAMPLE_ROWS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    counts_df = sample_df.select(id_col).dropna().groupBy(id_col).count()
    # Safe to collect: the sample size limits this list to about 16 frequent ids per task.
    frequent_ids = [
        row[id_col]
        for row in counts_df.where(F.col("count") >= _MIN_SAMPLE_OCCURRENCES).collect()
    ]
    if not frequent_ids:
        return df.withColumn(weight_col, F.lit(1))

    is_frequent = F.col(id_col).isin(frequent_ids)
    collapsed_df = (
        df.where(is_frequent).groupBy(*df.columns).agg(F.count("*").alias(weight_col))
    )
    return collapsed_df.unionByName(
        df.where(~is_frequent | F.col(id_col).isNull()).withColumn(weight_col, F.lit(1))
    )
