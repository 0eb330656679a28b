"""Tests for the outputs published by the end-to-end jobs."""

from pathlib import Path

from tests.support.sql_comparison import assert_same_rows
from tests.support.tables import at, collect_column, job, collect_rows, write_tables
from wattledger.plans import analysis_run, curation, dashboards, queries
from wattledger.reporting import queries as reporting
from wattledger.schemas import JOBS, LAKE_JOBS, RUNS
from wattledger.settings import AS_OF, create_session_with_overrides
from wattledger.sources.tables import read_table
from wattledger.sources.versions import VersionedFolder

NOW = at("2026-04-02")


def list_partitions(versioned_folder):
    return {
        path.name for path in Path(versioned_folder.path()).iterdir() if path.is_dir()
    }


def test_overview_refresh_replaces_previous_version_and_applies_filters(
    spark, tmp_path
):
    jobs = [
        job(1, 10.0),
        job(2, 20.0, site="south"),
        job(3, 40.0, site="south", category="ML"),
    ]
    data_dir = write_tables(tmp_path / "data", {JOBS: jobs})
    output_dir = str(tmp_path / "overview")

    def get_co2_metric(dashboard):
        (metric,) = collect_rows(
            dashboard.read("headline_figures").where("metric = 'co2_g'")
        )
        return metric["value"], metric["status"]

    dashboard = dashboards.refresh_overview(
        spark, data_dir, output_dir, NOW, co2_grams_per_joule=0.5
    )
    assert get_co2_metric(dashboard) == (35, "red")
    dashboards.refresh_overview(
        spark, data_dir, output_dir, NOW, 0.5, site="south", category=["WEB", "RL"]
    )
    assert get_co2_metric(dashboard) == (10, "yellow")
    assert collect_column(dashboard.read("top_jobs"), "total_j") == [20]
    assert len(list_partitions(dashboard)) == 10


def test_preaggregated_panels_match_direct_queries(spark, awkward_dir, tmp_path):
    dashboard = dashboards.refresh_overview(spark, awkward_dir, str(tmp_path), AS_OF)
    for panel in (
        "recent_daily_trends",
        "weekly_energy_delta",
        "monthly_category_energy",
        "energy_by_dimension",
    ):
        assert_same_rows(
            dashboard.read(panel).toArrow(),
            getattr(reporting, panel)(spark, awkward_dir).toArrow(),
        )


def test_repository_can_be_read_and_refreshed_independently(spark, tmp_path):
    repo_names = ["org_a", "org_A", "", "a/b=" + "x" * 300]
    facts = [job(n, repo_name=name) for n, name in enumerate(repo_names)]
    data_dir = write_tables(tmp_path / "data", {JOBS: facts, RUNS: facts})
    output_dir = str(tmp_path / "repositories")

    dashboard = dashboards.refresh_repositories(spark, data_dir, output_dir, NOW)
    for n, name in enumerate(repo_names):
        timeline = dashboards.read_repository_panel(dashboard, "commit_timeline", name)
        assert collect_column(timeline, "commit_id") == [f"c{n}"]
        assert len(timeline.inputFiles()) == 1
    assert dashboards.read_repository_panel(
        dashboard, "recent_changes_per_repo", "org_a"
    ).isEmpty()

    updated_dir = write_tables(
        tmp_path / "later", {RUNS: [fact | {"commit_id": "new"} for fact in facts]}
    )
    dashboards.refresh_repositories(spark, updated_dir, output_dir, NOW, repo="org_A")
    assert collect_column(dashboard.read("commit_timeline"), "commit_id") == [
        "c0",
        "c2",
        "c3",
        "new",
    ]
    assert set(
        collect_column(dashboard.read("job_structure_evolution"), "repo_name")
    ) == set(repo_names) - {"org_A"}
    assert dashboard.superseded() == []


def test_curation_replaces_tables_and_retains_all_snapshots(spark, tmp_path):
    for count in (3, 2):
        data_dir = write_tables(
            tmp_path / f"data{count}", {LAKE_JOBS: [job(n) for n in range(count)]}
        )
        published = curation.curate(
            read_table(spark, data_dir, LAKE_JOBS), str(tmp_path / "out")
        )

    curated_df = published.read("curated")
    features_df = published.read("feature_store")
    assert curated_df.count() == features_df.count() == 2
    assert set(curated_df.columns) - set(features_df.columns) == {
        "year",
        "month_num",
        "source_file",
        "converted_at",
    }
    assert not {"month", "week"} & set(curated_df.columns)
    assert all(".zstd." in file for file in curated_df.inputFiles())
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/out/snapshots").groupBy("run").count(), "count"
    ) == [2, 3]


def test_analysis_overrides_codegen_limit_without_modifying_caller_session(
    spark, empty_dir, monkeypatch
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []
    caller_session = create_session_with_overrides(spark, {config_key: "65535"})

    def fake_run_analysis(records, output):
        observed_limits.append(records.sparkSession.conf.get(config_key))
        (published := VersionedFolder(records.sparkSession, output)).replace_parts(
            {"summary": records}
        )
        return published

    monkeypatch.setattr(analysis_run, "run_analysis", fake_run_analysis)
    assert (
        queries.run_energy_analysis(caller_session, empty_dir).sparkSession
        is caller_session
    )
    assert (observed_limits, caller_session.conf.get(config_key)) == (["8000"], "65535")
