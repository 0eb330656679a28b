"""Top-k ranking, overall or per group, and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators.checkpoints import materialize
from wattledger.operators.joins import null_safe_join


def descending_order(
    metric_col: str, *tiebreakers: str, decimals: int | None = None
) -> list[Column]:
    """Build a sort order of ``metric_col`` descending, then ``tiebreakers`` ascending, always with nulls last.

    Floating-point sums vary slightly between runs. Rounding to ``decimals`` keeps that noise from breaking ties.
    """
    sort_col = F.col(metric_col) if decimals is None else F.round(metric_col, decimals)
    return [
        sort_col.desc_nulls_last(),
        *[F.asc_nulls_last(column) for column in tiebreakers],
    ]


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based row number.

    Spark applies the limit in each task before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, row_number).where(f"{name} <= {k}")


def top(
    df: DataFrame, order_by: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows of the table with a 1-based row number."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_top_k_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str,
    among: Column | None = None,
) -> DataFrame:
    """Add a rank for the top ``k`` rows that satisfy ``among``; all other rows get a null rank."""
    checkpoint_df = materialize(df)
    top_df = top(
        checkpoint_df if among is None else checkpoint_df.where(among),
        order_by,
        k,
        name,
    )
    return null_safe_join(checkpoint_df, F.broadcast(top_df.select(*keys, name)), keys)


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Keep the first or last row per key, in ascending order with nulls last. Null keys are treated as equal."""
    sort_fn = {"first": F.asc_nulls_last, "last": F.desc_nulls_first}[keep]
    return top_per_group(
        df, keys, [sort_fn(column) for column in order_by], 1, "_nth"
    ).drop("_nth")
