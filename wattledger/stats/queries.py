"""Statistical queries over the usable jobs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.numbers import null_if_negative
from wattledger.schemas import ENERGY_COLUMNS, RUNS
from wattledger.settings import REPORT_MONTH
from wattledger.sources.tables import read_table, read_usable_jobs
from wattledger.stats import distributions, plots


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewness and excess kurtosis of each energy column."""
    return plots.compute_energy_shape_stats(read_usable_jobs(spark, data_dir))


def energy_histograms(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Return histograms of each energy column, energy per method, power in ``month`` and run energy."""
    return plots.compute_energy_histograms(
        read_usable_jobs(spark, data_dir), read_table(spark, data_dir, RUNS), month
    )


def energy_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates for each energy column and the top eight job names by median energy."""
    return plots.compute_energy_density_curves(read_usable_jobs(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics per energy column, measurement method and category."""
    return plots.compute_energy_box_stats(read_usable_jobs(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between total energy, component energies and duration."""
    return plots.compute_correlation_matrix(read_usable_jobs(spark, data_dir))


def energy_duration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of energy against duration, capped at each category's 95th percentile."""
    return plots.compute_energy_duration_points(read_usable_jobs(spark, data_dir))


def approx_job_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and outlier caps per job name and energy column, ignoring negative readings."""
    non_negative_readings = {name: null_if_negative(name) for name in ENERGY_COLUMNS}
    jobs = read_usable_jobs(spark, data_dir).withColumns(non_negative_readings)
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return distributions.compute_approx_quantiles(
        jobs, ["job_name"], ENERGY_COLUMNS, probabilities
    )
