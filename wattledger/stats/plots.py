"""Datasets for the standard energy plots. ``jobs`` must contain usable or cleaned jobs.

Energy has a long-tailed distribution, so most plots cap it at a high quantile for readability.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import in_month
from wattledger.functions.energy import mean_power
from wattledger.functions.numbers import clip_upper
from wattledger.operators.checkpoints import measure
from wattledger.operators.concurrency import run_concurrently
from wattledger.operators.joins import join_lookup
from wattledger.operators.quantiles import (
    column_quantiles,
    overall_quantiles,
    quantiles,
)
from wattledger.operators.ranking import descending_order
from wattledger.operators.reshape import stack
from wattledger.schemas import (
    ENERGY_COLUMN,
    ENERGY_COLUMNS,
    JOB_MEASURES,
    MEASUREMENT_METHODS,
    RUN_ENERGY_COLUMN,
)
from wattledger.sources.tables import filter_valid_rows
from wattledger.stats import distributions

_MONTH_NAMES = "january february march april may june july august september october november december".split()


def compute_energy_shape_stats(jobs: DataFrame) -> DataFrame:
    return distributions.compute_shape_stats(
        jobs.unpivot([], list(ENERGY_COLUMNS), "measure", "x"), ["measure"]
    )


def compute_energy_histograms(
    jobs: DataFrame, runs: DataFrame, month: str
) -> DataFrame:
    """Compute histograms of each energy column, energy per method, power in ``month`` (``yyyy-MM``) and run energy."""
    power_series_name = f"{_MONTH_NAMES[int(month[-2:]) - 1]}_power"
    job_series = {
        **{name: F.col(name) for name in ENERGY_COLUMNS},
        **{
            method: F.when(F.col("measurement_src") == method, F.col(ENERGY_COLUMN))
            for method in MEASUREMENT_METHODS
        },
        power_series_name: F.when(in_month(month), mean_power()),
    }
    run_values = filter_valid_rows(runs).selectExpr(
        "'run_energy' as series", f"coalesce({RUN_ENERGY_COLUMN}, 0D) as x"
    )
    series = F.col("series")
    return distributions.compute_histograms(
        jobs.select(stack(["series", "x"], job_series)).unionByName(run_values),
        ["series"],
        bins=F.when(series == "run_energy", 20).otherwise(30),
        cap_quantile=F.when(
            series.isin(*MEASUREMENT_METHODS, power_series_name), 0.95
        ).otherwise(0.99),
    )


def compute_energy_density_curves(jobs: DataFrame, top_n: int = 8) -> DataFrame:
    """Compute density curves per energy column, and violin plot curves for the ``top_n`` job names by median energy."""

    def get_top_job_names() -> DataFrame:
        medians = quantiles(jobs, ["job_name"], ENERGY_COLUMN, {"median": 0.5})
        return (
            medians.orderBy(*descending_order("median", "job_name"))
            .limit(top_n)
            .select("job_name")
        )

    caps, top_job_names = run_concurrently(
        jobs.sparkSession,
        [
            lambda: overall_quantiles(jobs, ENERGY_COLUMNS, 0.99),
            lambda: measure(get_top_job_names()),
        ],
    )
    capped_jobs = distributions.cap_columns(jobs, caps)
    measure_values = capped_jobs.unpivot(
        [], list(ENERGY_COLUMNS), "name", "x"
    ).withColumn("kind", F.lit("measure"))
    violin_values = join_lookup(
        capped_jobs, top_job_names, ["job_name"], "semi"
    ).selectExpr("'job' as kind", "job_name as name", f"{ENERGY_COLUMN} as x")
    is_violin = F.col("kind") == "job"
    return distributions.compute_density_curves(
        measure_values.unionByName(violin_values),
        ["kind", "name"],
        points=F.when(is_violin, 100).otherwise(1000),
        margin=F.when(is_violin, 0.0).otherwise(0.5),
    )


def compute_energy_box_stats(jobs: DataFrame) -> DataFrame:
    """Compute box plot stats for each energy column, energy and power per method, and capped energy per category."""
    energy = F.col(ENERGY_COLUMN)
    method = F.col("measurement_src")
    is_known_method = method.isin(*MEASUREMENT_METHODS)
    plot_series = {
        "method_energy": (method, F.when(is_known_method, energy)),
        "method_power": (method, F.when(is_known_method, mean_power())),
        "category_energy": (
            F.col("category"),
            clip_upper(
                energy, overall_quantiles(jobs, [ENERGY_COLUMN], 0.99)[ENERGY_COLUMN]
            ),
        ),
    }
    measure_values = jobs.unpivot([], list(ENERGY_COLUMNS), "label", "x").withColumn(
        "plot", F.lit("measure")
    )
    values = jobs.select(stack(["plot", "label", "x"], plot_series)).unionByName(
        measure_values
    )
    return distributions.compute_box_stats(values, ["plot", "label"])


def compute_correlation_matrix(jobs: DataFrame) -> DataFrame:
    """Compute the lower triangle of the correlation matrix of the job measures."""
    return distributions.compute_correlations(
        jobs,
        [
            (measure_a, measure_b)
            for measure_b, measure_a in combinations(JOB_MEASURES, 2)
        ],
    )


def compute_energy_duration_points(
    jobs: DataFrame, cap_quantile: float = 0.95
) -> DataFrame:
    """Return each job's duration and energy, capped at the given quantile within its category."""
    caps = column_quantiles(
        jobs, ["category"], ["duration_s", ENERGY_COLUMN], cap_quantile
    )
    return join_lookup(jobs, caps, ["category"]).selectExpr(
        "id",
        "category",
        "least(duration_s, duration_s_quantile) as capped_duration_s",
        f"least({ENERGY_COLUMN}, {ENERGY_COLUMN}_quantile) as capped_energy_j",
    )
