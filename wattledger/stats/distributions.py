"""Shape statistics, histograms, kernel density estimates, box plot statistics and correlations.

Most functions take long-format input: the ``by`` columns identify a series and ``x`` holds its
finite values. All series are processed in the same scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.bands import Bands
from wattledger.functions.numbers import clip_upper, stddev_pop_sql
from wattledger.operators.checkpoints import measure
from wattledger.operators.joins import join_lookup, null_safe_join
from wattledger.operators.quantiles import quantiles

# Thresholds apply to the absolute skewness.
SKEWNESS_BANDS = Bands(("symmetric", "slight", "strong asymmetry"), (0.5, 1.0))

_WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9
_CELLS_PER_BANDWIDTH = 16
_KERNEL_CUTOFF = 8
# The sketch's rank error can reach 1 / accuracy plus one row, so target half the documented error bound.
_SKETCH_ACCURACY = 4_000


def compute_shape_stats(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute bias-corrected skewness and excess kurtosis for each non-constant series."""
    moments = values.groupBy(*by).agg(
        F.expr("count(x) as n"),
        F.expr("skewness(x) as g1"),
        F.expr("kurtosis(x) as g2"),
        F.expr("min(x) < max(x) as varies"),
    )
    bias_corrected = moments.where("varies").selectExpr(
        *by,
        "n",
        "if(n < 3, null, g1 * sqrt(n * (n - 1D)) / (n - 2D)) as skewness",
        "if(n < 4, null, ((n + 1D) * g2 + 6) * (n - 1D) / ((n - 2D) * (n - 3D))) as kurtosis",
    )
    return bias_corrected.withColumn("shape", SKEWNESS_BANDS.label(F.abs("skewness")))


def compute_histograms(
    values: DataFrame,
    by: Sequence[str],
    bins: int | Column,
    cap_quantile: float | Column,
) -> DataFrame:
    """Compute an equal-width histogram for each series, from its minimum to ``cap_quantile``.

    Values above the cap are counted in the last bin. ``bins`` and ``cap_quantile`` may be expressions
    over ``by``. Empty bins are included; constant series are omitted.
    """
    bounds = measure(
        quantiles(values, by, "x", {"low": 0.0, "high": cap_quantile})
        .where("low < high")
        .withColumn("bins", F.lit(bins))
    )
    bin_counts = (
        join_lookup(values.where("x is not null"), bounds, by, "inner")
        .groupBy(
            *by,
            F.expr(
                "int(least(floor((least(x, high) - low) * bins / (high - low)), bins - 1)) as bin"
            ),
        )
        .agg(F.expr("count(*) as filled"))
    )
    grid = bounds.table.selectExpr(
        "*", "(high - low) / bins as width", "explode(sequence(0, bins - 1)) as bin"
    )
    return null_safe_join(grid, bin_counts, [*by, "bin"]).selectExpr(
        *by,
        "bin",
        "low + bin * width as lower_edge",
        "low + (bin + 1) * width as upper_edge",
        "coalesce(filled, 0) as row_count",
        "coalesce(filled, 0) / n / width as density",
    )


def compute_density_curves(
    values: DataFrame, by: Sequence[str], points: int | Column, margin: float | Column
) -> DataFrame:
    """Compute Gaussian kernel density estimates at evenly spaced points, using Scott's rule for the bandwidth.

    The points span each series' range, extended on both sides by ``margin`` times that range. Values
    are first binned into cells 1/16 of a bandwidth wide, so the kernel is evaluated per cell instead
    of per value. The approximation error is less than 0.1 percent of the peak density.
    """
    kde_params = measure(
        values.groupBy(*by)
        .agg(
            *map(
                F.expr,
                [
                    "count(x) as n",
                    "min(x) as low",
                    "max(x) as high",
                    "stddev_samp(x) as spread",
                ],
            )
        )
        .where("low < high")
        .withColumns(
            {"points": F.lit(points), "margin": F.lit(margin) * F.expr("high - low")}
        )
        .selectExpr(
            *by,
            "n",
            "points",
            "spread * pow(n, -0.2) as bandwidth",
            "low - margin as start",
            "(high - low + 2 * margin) / (points - 1) as step",
        )
    )
    cells = (
        join_lookup(values.where("x is not null"), kde_params, by, "inner")
        .groupBy(
            *kde_params.table.columns,
            F.expr(f"floor((x - start) / bandwidth * {_CELLS_PER_BANDWIDTH}) as cell"),
        )
        .agg(F.expr("avg(x) as centre"), F.expr("count(*) as weight"))
    )
    first_point_sql = (
        f"greatest(floor((centre - {_KERNEL_CUTOFF} * bandwidth - start) / step), 0)"
    )
    last_point_sql = f"least(ceil((centre + {_KERNEL_CUTOFF} * bandwidth - start) / step), points - 1)"
    kernel_sums = (
        cells.withColumn(
            "point",
            F.expr(f"explode(sequence(int({first_point_sql}), int({last_point_sql})))"),
        )
        .groupBy(*by, "point")
        .agg(
            F.expr(
                "sum(weight * exp(-pow((start + point * step - centre) / bandwidth, 2) / 2)) as kernel_sum"
            )
        )
    )
    grid = kde_params.table.withColumn(
        "point", F.expr("explode(sequence(0, points - 1))")
    )
    return null_safe_join(grid, kernel_sums, [*by, "point"]).selectExpr(
        *by,
        "point",
        "start + point * step as x",
        "bandwidth",
        "coalesce(kernel_sum, 0) / (n * bandwidth * sqrt(2 * pi())) as density",
    )


def compute_box_stats(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, Tukey whiskers and the outlier count for each series."""
    quartiles = quantiles(values, by, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fence_offset_sql = f"{_WHISKER_IQR_MULTIPLIER} * (q3 - q1)"
    is_outlier = F.expr(
        f"(q1 - {fence_offset_sql}) - x > {_FENCE_TOLERANCE} or x - (q3 + {fence_offset_sql}) > {_FENCE_TOLERANCE}"
    )
    inlier_value = F.when(~is_outlier, F.col("x"))
    return (
        join_lookup(values, quartiles, by, "inner")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.count_if(is_outlier).alias("outliers"),
        )
    )


def compute_approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Estimate quantiles per group and column in a single scan, with a rank error of at most 0.05 percent.

    Group and column combinations that contain only nulls are omitted.
    """
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in probabilities.values()
    )
    sketch_template = "struct(count({0}) as n, percentile_approx({0}, array({1}), {2}) as estimates) as {0}"
    wide_df = df.groupBy(*by).agg(
        *[
            F.expr(sketch_template.format(name, probabilities_sql, _SKETCH_ACCURACY))
            for name in columns
        ]
    )
    quantile_exprs = [
        f"sketch.estimates[{index}] as {name}"
        for index, name in enumerate(probabilities)
    ]
    long_df = wide_df.unpivot(list(by), list(columns), "measure", "sketch").where(
        "sketch.n > 0"
    )
    return long_df.selectExpr(*by, "measure", "sketch.n", *quantile_exprs)


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    The correlation is null if either column is constant.
    """

    def build_correlation_sql(a: str, b: str) -> str:
        stddev_product_sql = " * ".join(
            stddev_pop_sql(f"if({other} is null, null, {column})")
            for column, other in ((a, b), (b, a))
        )
        labels_sql = f"'{a}' as measure_a, '{b}' as measure_b"
        return f"struct({labels_sql}, count({a}, {b}) as n, try_divide(covar_pop({a}, {b}), {stddev_product_sql}) as correlation)"

    return df.selectExpr(
        f"array({', '.join(build_correlation_sql(a, b) for a, b in pairs)}) as pairs"
    ).selectExpr("inline(pairs)")


def cap_columns(df: DataFrame, caps: dict[str, Column]) -> DataFrame:
    return df.withColumns(
        {name: clip_upper(F.col(name), cap) for name, cap in caps.items()}
    )
