"""Long forms and complete grids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_AXIS_LABELS = 100_000


def stack(
    names: Sequence[str], values_by_label: Mapping[object, Column | Sequence[Column]]
) -> Column:
    """Explode each input row into one row per entry of ``values_by_label``, for use in ``select``.

    The first column in ``names`` holds the entry's key and the others hold its values. This lets one scan
    and one aggregation serve several breakdowns.
    """
    structs = []
    for label, values in values_by_label.items():
        fields = [F.lit(label), *([values] if isinstance(values, Column) else values)]
        structs.append(
            F.struct(
                *[field.alias(name) for field, name in zip(fields, names, strict=True)]
            )
        )
    return F.inline(F.array(*structs))


def cross_join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Repeat each row for every distinct label of a one-column table, to lay out a complete grid.

    ``labels`` is the short axis of the grid, such as hours, months or sites; its distinct values
    travel as one array, and more than ``MAX_AXIS_LABELS`` are refused before they are gathered. The
    long axis, ``rows``, stays distributed and is not shuffled.
    """
    label_array = F.collect_list(F.struct(*labels.columns))
    limit_error = F.raise_error(
        f"A complete grid cannot have over {MAX_AXIS_LABELS} values of {labels.columns}."
    )
    limited_labels = labels.distinct().limit(MAX_AXIS_LABELS + 1)
    axis = limited_labels.agg(
        F.when(F.size(label_array) > MAX_AXIS_LABELS, limit_error).otherwise(
            label_array
        )
    ).scalar()
    return df.withColumn("_axis", axis).select(*df.columns, F.inline("_axis"))


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over all of ``df`` as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()


def fill_missing_dates(df: DataFrame, column: str, step_days: int = 1) -> DataFrame:
    """Add a row of nulls for each missing date between the first and the last. ``df`` must have one row per date."""
    dates = F.expr(
        f"explode(sequence(min({column}), max({column}), interval {step_days} days)) as {column}"
    )
    return df.select(dates).join(df, column, "left")
