"""Analysis queries over the usable jobs and valid runs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.analysis import advice, profiles, trends
from wattledger.schemas import READINGS, RUNS
from wattledger.settings import REPORT_MONTH
from wattledger.sources.tables import read_table, read_usable_jobs


def site_and_arch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare and rank sites and processor architectures by mean energy per job."""
    return profiles.site_and_arch_stats(read_usable_jobs(spark, data_dir))


def rank_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten job names by mean energy per execution and the top eight by median."""
    return profiles.rank_jobs(read_usable_jobs(spark, data_dir))


def repo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's energy statistics, share, variability, mean job duration and dominant component."""
    return profiles.repo_profile(read_usable_jobs(spark, data_dir))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workload category's energy statistics, repository count and share of total energy."""
    return profiles.category_profile(read_usable_jobs(spark, data_dir))


def component_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down energy by hardware component per repository, per category and overall."""
    return profiles.component_mix(
        read_usable_jobs(spark, data_dir), read_table(spark, data_dir, READINGS)
    )


def run_energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run-level energy statistics per repository, per trigger and overall."""
    return profiles.run_energy_stats(read_table(spark, data_dir, RUNS))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly energy per category, with the month-over-month change in total energy."""
    return trends.monthly_category_trend(read_usable_jobs(spark, data_dir))


def compare_months(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2026-04",
    second_month: str = "2026-05",
) -> DataFrame:
    """Compare each job name's mean energy between two months."""
    return trends.compare_months(
        read_usable_jobs(spark, data_dir), first_month, second_month
    )


def month_deep_dive(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Break down one month's energy by day, repository, trigger and category."""
    return trends.month_breakdown(read_usable_jobs(spark, data_dir), month)


def energy_heatmaps(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Return the cells of four heatmaps: job by hour, hour by site, category by site and site by method."""
    return trends.heatmaps(read_usable_jobs(spark, data_dir), month)


def weekly_energy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly energy per repository, plus an overall series with missing weeks filled."""
    return trends.weekly_series(read_usable_jobs(spark, data_dir))


def optimization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top energy consumers and the main gaps in metering coverage."""
    return advice.optimization_report(read_usable_jobs(spark, data_dir))
