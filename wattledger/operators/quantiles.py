"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead uses a
histogram, partially aggregated before the shuffle, to find the bucket containing each target rank. Further
scans refine that bucket until it is small enough to sort. Two scans are enough for
tens of millions of rows per group, and three for hundreds of billions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators.checkpoints import measure
from wattledger.operators.joins import join_lookup
from wattledger.settings import QUANTILE_SORT_ROWS

# Log-scale buckets about 4% wide. The offset preserves the sign of even the smallest doubles.
_MAGNITUDE_BUCKET = "if(_x = 0, 0, floor(signum(_x) * (ln(abs(_x)) * 24 + 20000)))"
_BUCKETS_PER_SPAN = 16_384
_BUCKET_CONTAINS_RANK = "_below <= _rank and _rank < _below + _rows"


def quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float | Column],
) -> DataFrame:
    """Return the value count ``n`` and each named, linearly interpolated quantile per group with non-null values.

    A probability may be an expression over the ``group_by`` columns.
    """
    positions = {
        name: (F.col("n") - 1) * probability
        for name, probability in probabilities.items()
    }
    return values_at_positions(df, group_by, column, positions)


def column_quantiles(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str], probability: float
) -> DataFrame:
    """Return one row per group, with the quantile of each column as ``<column>_quantile``."""
    values_df = df.select(
        *group_by, F.posexplode(F.array(*columns)).alias("_column", "_value")
    )
    quantiles_df = quantiles(
        values_df, [*group_by, "_column"], "_value", {"_quantile": probability}
    )
    return quantiles_df.groupBy(*group_by).agg(
        *[
            F.expr(f"max(if(_column = {i}, _quantile, null)) as {name}_quantile")
            for i, name in enumerate(columns)
        ]
    )


def overall_quantiles(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, Column]:
    """Return each column's quantile over the whole table as a literal, which is null if the column has no values."""
    row = column_quantiles(df, [], columns, probability).first()
    return {
        column: F.lit(value).cast("double")
        for column, value in zip(columns, row, strict=True)
    }


def values_at_positions(
    df: DataFrame, group_by: Sequence[str], column: str, positions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's values at zero-based positions in sorted order, interpolating fractional positions.

    Positions are expressions over ``n``, the group's value count. Values must not be NaN;
    nulls are ignored.
    """
    sort_limit = QUANTILE_SORT_ROWS.get(df.sparkSession)
    values_df = df.where(F.col(column).isNotNull()).selectExpr(
        *group_by, f"double(`{column}`) as _x"
    )

    ranks = F.array(
        *[
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        ]
    )
    buckets_df = (
        _build_histogram(values_df, group_by, _MAGNITUDE_BUCKET)
        .withColumn("n", F.sum("_rows").over(Window.partitionBy(*group_by)))
        .withColumn("_rank", F.explode(F.array_distinct(ranks)))
        .where(_BUCKET_CONTAINS_RANK)
    )
    refined_bucket_expr = f"if(_rows <= {sort_limit} or _low = _high, _x, floor((_x - _low) / (_high - _low) * {_BUCKETS_PER_SPAN}))"
    while True:
        checkpoint = measure(
            buckets_df, widest=F.expr("max(if(_low < _high, _rows, 0))")
        )
        buckets_df = checkpoint.table
        max_unresolved_rows = checkpoint.metrics["widest"]
        if not max_unresolved_rows:
            break
        candidates_df = join_lookup(
            values_df,
            checkpoint,
            group_by,
            "inner",
            F.expr("_x between _low and _high"),
        )
        buckets_df = (
            _build_histogram(
                candidates_df.withColumnRenamed("_below", "_skipped"),
                [*group_by, "n", "_rank", "_skipped"],
                refined_bucket_expr,
            )
            .withColumn("_below", F.expr("_skipped + _below"))
            .where(_BUCKET_CONTAINS_RANK)
            .drop("_skipped")
        )
        if max_unresolved_rows <= sort_limit:
            break

    return buckets_df.groupBy(*group_by, "n").agg(
        *[_interpolate(position).alias(name) for name, position in positions.items()]
    )


def _build_histogram(
    values_df: DataFrame, group_by: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Compute the row count, min, max and number of rows in lower buckets for each group and bucket."""
    lower_buckets = (
        Window.partitionBy(*group_by)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        values_df.groupBy(*group_by, F.expr(f"{bucket_expr} as _bucket"))
        .agg(
            F.expr("count(*) as _rows"),
            F.expr("min(_x) as _low"),
            F.expr("max(_x) as _high"),
        )
        .withColumn("_below", F.coalesce(F.sum("_rows").over(lower_buckets), F.lit(0)))
        .drop("_bucket")
    )


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(F.col("_rank") == F.floor(position), F.col("_low")))
    upper = F.max(F.when(F.col("_rank") == F.ceil(position), F.col("_low")))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position - F.floor(position))
    )
