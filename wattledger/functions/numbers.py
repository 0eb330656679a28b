"""Numeric expressions for null and non-finite handling, string parsing and safe division."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^[+-]?(\d++[.,]?\d*+|[.,]\d++)([eE][+-]?\d++)?\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < float("inf")


def zero_if_non_finite(column: str) -> Column:
    """Replace NaN and infinite values with 0, preserving nulls."""
    return F.expr(f"if(abs({column}) >= double('inf'), 0D, {column})")


def zero_if_missing(column: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.expr(f"if(abs({column}) < double('inf'), {column}, 0D)")


def null_if_non_finite(column: str) -> Column:
    return F.expr(f"if(abs({column}) < double('inf'), {column}, null)")


def null_if_negative(column: str) -> Column:
    """Replace negative values, which indicate a meter outage, with null."""
    return F.expr(f"if({column} >= 0, {column}, null)")


def stddev_pop_sql(value: str) -> str:
    """Return SQL for the population standard deviation. Constant input gives null, as rounding may prevent an exact 0."""
    return f"if(min({value}) < max({value}), stddev_pop({value}), null)"


def parse_number(cell: Column) -> Column:
    """Parse a number with a decimal point or comma, returning null if invalid. The result may overflow to infinity."""
    return F.when(
        cell.rlike(_DECIMAL_PATTERN),
        F.replace(cell, F.lit(","), F.lit(".")).cast("double"),
    )


def clip_upper(value: Column, upper_bound: Column) -> Column:
    """Clip ``value`` to ``upper_bound``. Unlike ``least``, a null value stays null."""
    return F.when(value > upper_bound, upper_bound).otherwise(value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def percent_change(current: Column, previous: Column) -> Column:
    return percent(current - previous, previous)


def argmax(candidates: Mapping[object, Column], tolerance: float = 0.0) -> Column:
    """Return the key of the first candidate within ``tolerance`` of the maximum."""
    threshold = F.greatest(*candidates.values()) - tolerance
    return F.coalesce(
        *[F.when(value >= threshold, F.lit(key)) for key, value in candidates.items()]
    )
