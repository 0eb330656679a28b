"""Run the end-to-end jobs on the tables in a data folder. ``output`` defaults to a scratch folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.cleaning.jobs import PROVENANCE_COLUMNS
from wattledger.operators.checkpoints import scratch_folder
from wattledger.plans import analysis_run, curation, dashboards
from wattledger.schemas import LAKE_JOBS
from wattledger.settings import AS_OF, CODEGEN_CONFIG, create_session_with_overrides
from wattledger.sources.tables import read_table
from wattledger.sources.versions import VersionedFolder

_DESCRIPTIVE_COLUMNS = "commit_id project_name branch trigger arch measurement_src zero_suspect hour".split()


def refresh_overview_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Publish the overview panels and return the headline metrics with their status colours."""
    dashboard = dashboards.refresh_overview(
        spark, data_dir, output or scratch_folder(spark, "overview"), now
    )
    return dashboard.read("headline_figures")


def refresh_repo_dashboards(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Publish the history panels of every repository and return row counts per repository and panel."""
    dashboard = dashboards.refresh_repositories(
        spark, data_dir, output or scratch_folder(spark, "repositories"), now
    )
    return dashboards.count_panel_rows(dashboard)


def curate_job_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the curated feature table for the data lake jobs and return its identifiers, measures and features."""
    output_folder = curation.curate(
        read_table(spark, data_dir, LAKE_JOBS),
        output or scratch_folder(spark, "curated"),
    )
    return output_folder.read("curated").drop(
        *_DESCRIPTIVE_COLUMNS, *PROVENANCE_COLUMNS
    )


def run_energy_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis on the data lake jobs, publish the results and return the one-row summary."""
    folder = output or scratch_folder(spark, "analysis")
    analysis_run.run_analysis(
        read_table(
            create_session_with_overrides(spark, CODEGEN_CONFIG), data_dir, LAKE_JOBS
        ),
        folder,
    )
    return VersionedFolder(spark, folder).read("summary")
