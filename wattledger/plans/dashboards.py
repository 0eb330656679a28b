"""Refresh the overview and repository dashboards. Each refresh publishes all of its panels atomically."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.checkpoints import materialize
from wattledger.operators.concurrency import run_concurrently
from wattledger.reporting import overview, repositories, views
from wattledger.schemas import FACT_TABLES, INGESTION_LOG, LINEAGE
from wattledger.sources import filesystem
from wattledger.sources.buckets import link_unchanged_buckets, write_buckets
from wattledger.sources.tables import (
    filter_by_allowed_values,
    read_table,
    read_tables,
    create_literal_df,
)
from wattledger.sources.versions import VersionedFolder

FilterSelection = str | Sequence[str] | None

_REPO_BUCKETS = 16


def refresh_overview(
    spark: SparkSession,
    data_dir: str,
    output: str,
    now: datetime,
    co2_grams_per_joule: float = overview.CO2_GRAMS_PER_JOULE,
    site: FilterSelection = None,
    category: FilterSelection = None,
    repo: FilterSelection = None,
) -> VersionedFolder:
    """Publish each overview panel as a part of ``output``, optionally filtered by site, category or repository."""
    jobs, readings, runs = (
        filter_by_allowed_values(facts, site=site, category=category, repo_name=repo)
        for facts in read_tables(spark, data_dir, *FACT_TABLES)
    )
    ingestion_log = read_table(spark, data_dir, INGESTION_LOG)
    totals = materialize(overview.job_totals(jobs, now))
    dashboard = VersionedFolder(spark, output)
    dashboard.replace_parts(
        {
            "headline_figures": overview.headline_figures(
                totals, ingestion_log, now, co2_grams_per_joule
            ),
            "recent_daily_trends": overview.recent_daily_trends(totals, readings, now),
            "weekly_energy_delta": views.weekly_energy_delta(totals),
            "monthly_category_energy": overview.monthly_category_energy(totals),
            "energy_by_dimension": overview.energy_by_dimension(totals, now),
            "job_component_power": overview.job_component_power(readings),
            "top_jobs": overview.top_jobs(jobs),
            "top_repositories": overview.top_repositories(runs),
            "hourly_ingestion_health": views.hourly_ingestion_health(
                ingestion_log, now
            ).where("in_last_week"),
            "lineage_quality": overview.lineage_quality(
                filter_by_allowed_values(
                    read_table(spark, data_dir, LINEAGE), site=site
                )
            ),
        }
    )
    return dashboard


def refresh_repositories(
    spark: SparkSession,
    data_dir: str,
    output: str,
    now: datetime,
    repo: FilterSelection = None,
) -> VersionedFolder:
    """Publish the history panels as parts of ``output``. If ``repo`` is set, other repositories are left unchanged.

    Partitioning by repository would create millions of small files, and not every name is a valid path.
    Panels are instead bucketed by a hash of the name and sorted by name; see ``read_repository_panel``.
    """
    jobs, readings, runs = (
        filter_by_allowed_values(facts, repo_name=repo)
        for facts in read_tables(spark, data_dir, *FACT_TABLES)
    )
    panels = {
        "commit_timeline": repositories.commit_timeline(runs),
        "job_structure_evolution": views.job_structure_evolution(jobs),
        "top_commits_per_repo": repositories.top_commits(runs, jobs),
        "recent_changes_per_repo": repositories.recent_changes(runs),
        "repo_daily_trends": repositories.daily_trends(jobs, readings, now),
        "repo_trigger_and_branch_energy": repositories.trigger_and_branch_energy(jobs),
    }
    dashboard = VersionedFolder(spark, output)
    repo_names = [repo] if isinstance(repo, str) else repo
    affected_buckets = (
        _get_repo_buckets(spark, repo_names)
        if repo_names is not None and dashboard.current()
        else None
    )

    def write_panel(name: str, panel: DataFrame, folder: str) -> None:
        if affected_buckets is not None:
            panel = panel.unionByName(
                dashboard.read(name, affected_buckets).where(
                    ~F.col("repo_name").isin(list(repo_names))
                )
            )
            link_unchanged_buckets(
                spark, dashboard.path(name), folder, affected_buckets
            )
        write_buckets(panel, _bucket(), folder, ["repo_name"])

    with dashboard.publishing() as version:
        run_concurrently(
            spark,
            [
                partial(write_panel, name, panel, f"{version}/{name}")
                for name, panel in panels.items()
            ],
        )
    return dashboard


def read_repository_panel(
    dashboard: VersionedFolder, panel: str, repo: str
) -> DataFrame:
    """Read a panel's rows for one repository. The scan is pruned to one bucket and its matching row groups."""
    return dashboard.read(panel, _get_repo_buckets(dashboard.spark, [repo])).where(
        F.col("repo_name") == repo
    )


def count_panel_rows(dashboard: VersionedFolder) -> DataFrame:
    """Count the published rows per repository and panel."""
    panel_names = filesystem.list_child_names(
        dashboard.spark, dashboard.path(), "[a-z]*"
    )
    panels = [
        dashboard.read(name).selectExpr("repo_name", f"'{name}' as panel")
        for name in panel_names
    ]
    return (
        reduce(DataFrame.unionByName, panels)
        .groupBy("repo_name", "panel")
        .agg(F.expr("count(*) as row_count"))
    )


def _bucket() -> Column:
    return F.pmod(F.xxhash64("repo_name"), F.lit(_REPO_BUCKETS))


def _get_repo_buckets(spark: SparkSession, repo_names: Sequence[str]) -> list[int]:
    repos_df = create_literal_df(
        spark, [(name,) for name in repo_names], "repo_name string"
    )
    return [row[0] for row in repos_df.select(_bucket()).collect()]
