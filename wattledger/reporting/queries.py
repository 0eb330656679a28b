"""Query entry points for reporting views, dashboard panels and audits over a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.reporting import audits, overview, repositories, views
from wattledger.schemas import INGESTION_LOG, JOBS, LINEAGE, READINGS, RUNS
from wattledger.settings import AS_OF
from wattledger.sources.tables import read_table, read_tables


def daily_energy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy, job count and duration by day, site and architecture."""
    return views.daily_energy_by_site(read_table(spark, data_dir, JOBS))


def daily_energy_by_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and job count by day, site and measurement method."""
    return views.daily_energy_by_measurement(read_table(spark, data_dir, JOBS))


def top_jobs_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy by job, repository, site, category and method, and rank the top ten."""
    return views.top_jobs_energy(read_table(spark, data_dir, JOBS))


def daily_component_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and mean power by day, site, job and hardware component."""
    return views.daily_component_energy(read_table(spark, data_dir, READINGS))


def hourly_ingestion_health(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return hourly ingestion volume and success rate."""
    return views.hourly_ingestion_health(
        read_table(spark, data_dir, INGESTION_LOG), now
    )


def monthly_job_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's monthly energy, mean component energy and mean duration."""
    return views.monthly_job_energy(read_table(spark, data_dir, JOBS))


def run_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its commit, energy and job totals."""
    return views.run_commit_history(*read_tables(spark, data_dir, RUNS, JOBS))


def commit_energy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's energy delta from the previous run on the same branch."""
    return views.commit_energy_delta(read_table(spark, data_dir, RUNS))


def job_structure_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct job count and energy usage per repository and day."""
    return views.job_structure_evolution(read_table(spark, data_dir, JOBS))


def weekly_energy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly energy with its week-over-week change and status colour."""
    return views.weekly_energy_delta(read_table(spark, data_dir, JOBS))


def publish_reporting_views(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Register the reporting views for ``spark.sql`` and return their row counts."""
    return views.count_view_rows(spark, views.register_views(spark, data_dir, now))


def dashboard_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites, categories, repositories and jobs available in dashboard filters."""
    return overview.filter_values(read_table(spark, data_dir, JOBS))


def energy_by_dimension(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return energy and job share per site, per architecture and per measurement method."""
    return overview.energy_by_dimension(read_table(spark, data_dir, JOBS), now)


def recent_daily_trends(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return daily energy per site, per measurement method and per component for the last 30 days."""
    return overview.recent_daily_trends(
        *read_tables(spark, data_dir, JOBS, READINGS), now
    )


def monthly_category_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the energy of all valid jobs by month and category."""
    return overview.monthly_category_energy(read_table(spark, data_dir, JOBS))


def job_component_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean power draw per job and component."""
    return overview.job_component_power(read_table(spark, data_dir, READINGS))


def top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by mean energy per run."""
    return overview.top_repositories(read_table(spark, data_dir, RUNS))


def lineage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare parsed and inserted record counts by site and file type."""
    return overview.lineage_quality(read_table(spark, data_dir, LINEAGE))


def commit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy of each valid run with its timestamp, commit, branch and trigger."""
    return repositories.commit_timeline(read_table(spark, data_dir, RUNS))


def top_commits_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 commit runs by energy for each repository."""
    return repositories.top_commits(*read_tables(spark, data_dir, RUNS, JOBS))


def recent_changes_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's ten latest energy deltas between consecutive runs on a branch."""
    return repositories.recent_changes(read_table(spark, data_dir, RUNS))


def repo_daily_trends(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return 90-day trends of job energy, job duration, component power and suspect zeros per repository."""
    return repositories.daily_trends(*read_tables(spark, data_dir, JOBS, READINGS), now)


def repo_trigger_and_branch_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's energy per trigger and its top ten branches by energy."""
    return repositories.trigger_and_branch_energy(read_table(spark, data_dir, JOBS))


def reconcile_energy_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's measured energy total with its job-level and component-level sums."""
    return audits.reconcile_grains(*read_tables(spark, data_dir, RUNS, JOBS, READINGS))


def explain_commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the job with the largest energy increase in each run whose energy rose by at least 5%."""
    return audits.explain_regressions(*read_tables(spark, data_dir, RUNS, JOBS))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct run, commit and job counts by repository, by month, by both and overall."""
    return audits.estimate_distinct_activity(read_table(spark, data_dir, READINGS))


def audit_mirrored_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report double-counted energy and the mirroring sites per repository and month."""
    return audits.summarize_mirrored_jobs(read_table(spark, data_dir, JOBS))
