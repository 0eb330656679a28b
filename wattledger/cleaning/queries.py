"""Cleaning queries and data quality reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.cleaning import jobs, reports, series
from wattledger.operators.checkpoints import materialize, scratch_folder
from wattledger.schemas import HISTORY_ORDER, JOB_MEASURES, LAKE_JOBS
from wattledger.sources.tables import read_table, read_usable_jobs
from wattledger.sources.versions import VersionedFolder


def clean_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lake's job records: cap outliers, fill gaps and missing labels, and deduplicate."""
    return jobs.clean_jobs(read_table(spark, data_dir, LAKE_JOBS)).select(
        *jobs.CLEAN_COLUMNS
    )


def fill_job_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised category, project and measurement method of each lake record."""
    labelled = jobs.fill_labels(read_table(spark, data_dir, LAKE_JOBS))
    return labelled.select(
        "record_id", "category", "project_name", "measurement_src"
    ).distinct()


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of cleaned jobs with zero energy, suspect readings or unknown labels."""
    return reports.quality_report(clean_jobs(spark, data_dir))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative values, outliers and zero-streak rows remaining in each measure after cleaning."""
    job_series = clean_jobs(spark, data_dir).select(
        "job_name", *jobs.RECORD_ORDER, *JOB_MEASURES
    )
    return reports.anomaly_report(materialize(job_series))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after cleaning, and the coverage of the cleaned data."""
    return reports.cleaning_funnel(
        read_table(spark, data_dir, LAKE_JOBS), clean_jobs(spark, data_dir)
    )


def export_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export cleaned energy per site, category, method and month as CSV, then read it back."""
    with VersionedFolder(
        spark, output_dir or scratch_folder(spark, "summary")
    ).publishing() as version_dir:
        reports.write_monthly_summary(clean_jobs(spark, data_dir), version_dir)
    return reports.read_monthly_summary(spark, version_dir)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings of usable jobs that are more than three standard deviations from their measure's mean."""
    return series.zscore_outliers(read_usable_jobs(spark, data_dir), JOB_MEASURES)


def zero_energy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect meter dropouts: three or more consecutive executions of a job where a measure is zero."""
    usable = read_usable_jobs(spark, data_dir)
    return series.zero_streaks(
        usable, JOB_MEASURES, ["job_name"], HISTORY_ORDER, ends=["id", "date"]
    )
