"""Winsorization, gap filling and anomaly detection for series of meter readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.functions.numbers import (
    clip_upper,
    stddev_pop_sql,
    is_finite,
    null_if_negative,
)
from wattledger.operators.checkpoints import MeasuredCheckpoint
from wattledger.operators.joins import Transform, prepare_lookup_join
from wattledger.operators.ordered import apply_window, with_running_totals
from wattledger.operators.quantiles import column_quantiles
from wattledger.operators.reshape import stack

CAP_QUANTILE = 0.99
MAX_INTERPOLATED_GAP = 5
MAX_FORWARD_FILL_GAP = 20
ZSCORE_THRESHOLD = 3.0
MIN_STREAK_ROWS = 3


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    probability: float = CAP_QUANTILE,
) -> DataFrame:
    """Replace negative readings with null and cap the rest at a per-group quantile."""
    return fit_winsorizer(df, columns, group_by, probability)(df)


def fit_winsorizer(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    probability: float = CAP_QUANTILE,
) -> Transform:
    """Compute the per-group caps for ``winsorize`` and return a transform that applies them."""
    readings = {name: null_if_negative(name) for name in columns}
    join_caps = prepare_lookup_join(
        df,
        column_quantiles(df.withColumns(readings), group_by, columns, probability),
        group_by,
    )
    capped = {
        name: clip_upper(reading, F.col(f"{name}_quantile"))
        for name, reading in readings.items()
    }
    return (
        lambda input_df: join_caps(input_df)
        .withColumns(capped)
        .drop(*[f"{name}_quantile" for name in columns])
    )


def fill_gaps(
    df: DataFrame,
    columns: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Fill consecutive nulls in each column, choosing the method by gap length.

    Short gaps between two readings are linearly interpolated by row position. Medium gaps and short
    trailing gaps are forward-filled. Long gaps and leading gaps stay entirely null.
    """
    return apply_window(
        df,
        partition_by,
        order_by,
        lambda rows, window: fill_gaps_over(rows, window, columns),
        MAX_FORWARD_FILL_GAP,
        MAX_FORWARD_FILL_GAP,
    )


def fill_gaps_over(
    df: DataFrame, window: WindowSpec, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Fill gaps as in ``fill_gaps``, over a window with ``MAX_FORWARD_FILL_GAP`` rows of context on each side.

    A row with weight n represents n consecutive duplicates and is filled with the value for the first one.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.expr(f"sum(double({weight}))")
    indexed = df.withColumns(
        {
            "_last": weight_sum.over(running_window),
            "_end": weight_sum.over(full_window) + 1,
        }
    )
    indexed = indexed.withColumn("_first", F.expr(f"_last - {weight} + 1"))

    neighbour_exprs = {}
    span_exprs = {}
    fill_exprs = {}
    for name in columns:
        left = f"_left_{name}"
        right = f"_right_{name}"
        span = f"_span_{name}"
        neighbour_exprs |= {
            left: F.expr(f"last({name}) ignore nulls").over(running_window),
            f"{left}_at": F.expr(f"last(nvl2({name}, _last, null)) ignore nulls").over(
                running_window
            ),
            right: F.expr(f"lead({name}) ignore nulls").over(window),
            f"{right}_at": F.expr(
                f"lead(nvl2({name}, _first, null)) ignore nulls"
            ).over(window),
        }
        # Distance between the readings on either side of a gap, i.e. the gap length plus one.
        span_exprs[span] = F.expr(f"coalesce({right}_at, _end) - {left}_at")
        delta = f"coalesce(({right} - {left}) / {span} * (_first - {left}_at), 0)"
        fill_exprs[name] = F.expr(f"""case
                when {name} is not null then {name}
                when {span} <= {MAX_INTERPOLATED_GAP + 1} then {left} + {delta}
                when {span} <= {MAX_FORWARD_FILL_GAP + 1} then {left}
            end""")
    return (
        indexed.withColumns(neighbour_exprs)
        .withColumns(span_exprs)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def zscore_outliers(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = ("id",),
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Return one row per reading more than ``threshold`` population standard deviations from its column's mean."""
    stats = df.selectExpr(
        *[f"struct(avg({name}), {stddev_pop_sql(name)})" for name in columns]
    ).first()
    scores = {
        name: (
            F.col(name),
            F.try_divide(F.col(name) - F.lit(mean), F.lit(stddev).cast("double")),
        )
        for name, (mean, stddev) in zip(columns, stats, strict=True)
    }
    z = F.col("z")
    return df.select(*keep, stack(["measure", "value", "z"], scores)).where(
        (F.abs(z) > threshold) & is_finite(z)
    )


def zero_streaks(
    df: DataFrame | MeasuredCheckpoint,
    columns: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    ends: Sequence[str] = (),
    min_rows: int = MIN_STREAK_ROWS,
) -> DataFrame:
    """Return one row per streak of zeros in a column, with the first and last value of each column in ``ends``.

    Uses the gaps-and-islands pattern: zeros in the same streak share a running count of non-zero or
    null readings. Grouping by that count handles streaks of any length with a regular aggregation.
    """
    break_flags = {
        f"_breaks_{name}": F.expr(f"if({name} = 0, 0, 1)") for name in columns
    }
    running_counts = with_running_totals(
        df, partition_by, order_by, {"_nth": F.lit(1), **break_flags}
    )
    streak_ids = {
        name: F.expr(f"if({name} = 0, _breaks_{name}, null)") for name in columns
    }
    boundary_aggs = (("first", "min_by"), ("last", "max_by"))
    return (
        running_counts.select(
            *partition_by, *ends, "_nth", stack(["measure", "_stretch"], streak_ids)
        )
        .where("_stretch is not null")
        .groupBy("measure", *partition_by, "_stretch")
        .agg(
            *[
                F.expr(f"{agg_func}({name}, _nth) as {prefix}_{name}")
                for name in ends
                for prefix, agg_func in boundary_aggs
            ],
            F.expr("count(*) as streak_rows"),
        )
        .where(f"streak_rows >= {min_rows}")
        .drop("_stretch")
    )
