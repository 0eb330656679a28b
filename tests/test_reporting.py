"""Tests for view, audit and analysis behaviour not covered by the reference SQL comparison."""

import pytest

from tests.support.plans import get_query_plan
from tests.support.sql_comparison import run_sql
from tests.support.tables import (
    at,
    collect_column,
    create_df,
    job,
    collect_rows,
    write_tables,
)
from wattledger.analysis import profiles, trends
from wattledger.reporting import audits, duckdb_sql, queries, views
from wattledger.schemas import JOBS, READINGS, RUNS


def test_delta_pct_is_null_when_previous_energy_is_zero(spark):
    runs = create_df(
        spark, RUNS, [job(n, energy) for n, energy in enumerate([10, 0, 5, None, 7])]
    )
    deltas = collect_rows(views.commit_energy_delta(runs), "date")
    assert [(row["delta_j"], row["delta_pct"]) for row in deltas] == [
        (-10, -100),
        (5, None),
        (None, None),
    ]


@pytest.mark.parametrize(("same_site", "job_count"), [(False, 4), (True, 2)])
def test_job_count_for_run_mirrored_across_sites(spark, same_site, job_count):
    runs = create_df(spark, RUNS, [job(1, site=site) for site in "ab"])
    jobs = create_df(
        spark,
        JOBS,
        [job(1, site=site, job_name=name) for site in "ab" for name in "xy"],
    )
    assert (
        collect_column(views.run_commit_history(runs, jobs, same_site), "job_count")
        == [job_count] * 2
    )


def test_regression_can_be_attributed_to_new_job(spark):
    runs = create_df(spark, RUNS, [job(1, 100.0), job(2, 105.0), job(3, 106.0)])
    jobs = create_df(
        spark,
        JOBS,
        [
            job(1, 90.0),
            job(2, 91.0),
            job(2, 4.0, job_name="new"),
            job(1, 9.0, job_name="gone"),
        ],
    )
    (regression,) = collect_rows(audits.explain_regressions(runs, jobs))
    assert (
        regression["prev_commit_id"],
        regression["job_name"],
        regression["job_growth_j"],
    ) == ("c1", "new", 4)


def test_register_views_replaces_existing_views(spark, tmp_path):
    for count in (1, 2):
        data_dir = write_tables(
            tmp_path / str(count), {JOBS: [job(n) for n in range(count)]}
        )
        views.register_views(spark, data_dir, at("2026-06-29"))
        assert (
            spark.sql("select sum(job_runs) from daily_energy_by_site").first()[0]
            == count
        )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(queries.recent_daily_trends(spark, sample_dir))
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(scans) == 2 and all(
        "EqualTo(is_valid,true)" in scan and "GreaterThan(date," in scan
        for scan in scans
    )
    assert "commit_id" not in plan and plan.count(") Exchange") == 1


def test_approx_distinct_counts_are_within_tolerance(spark, any_data_dir):
    def index_by_group(table):
        return {
            (row.pop("level"), row.pop("repo_name"), row.pop("month")): row
            for row in table.to_pylist()
        }

    estimated = index_by_group(
        queries.approx_distinct_activity(spark, any_data_dir).toArrow()
    )
    exact = index_by_group(run_sql(duckdb_sql.EXACT_DISTINCT_ACTIVITY, any_data_dir))

    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group] == pytest.approx(counts, rel=0.03)
        assert estimated[group]["row_count"] == counts["row_count"]


def test_merged_sketches_count_shared_values_once(spark):
    readings = spark.range(600_000).selectExpr(
        "true as is_valid",
        "timestamp_seconds(0) as date",
        "string(id div 200000) as repo_name",
        "string(id) as pipeline_id",
        "string(id % 200000) as commit_id",
        "if(id % 2 = 0, '', null) as job_name",
    )
    (overall,) = collect_rows(
        audits.estimate_distinct_activity(readings).where("level = 'all'")
    )
    estimates = [
        overall[name] for name in ("distinct_runs", "distinct_commits", "distinct_jobs")
    ]
    assert estimates == pytest.approx([600_000, 200_000, 0], rel=0.03)


def test_overall_component_mix_falls_back_to_jobs(spark):
    invalid_readings = create_df(spark, READINGS, [job(1, is_valid=False)])
    mix_df = profiles.component_mix(
        create_df(spark, JOBS, [job(1, cpu_j=6.0)]), invalid_readings
    )
    assert collect_column(mix_df.where("scope = 'all'"), "share_pct", "component") == [
        60,
        10,
        10,
        10,
        10,
    ]


def test_pivot_heatmap_returns_zero_filled_matrix(spark):
    jobs = create_df(
        spark,
        JOBS,
        [job(1, 2.0), job(2, 3.0), job(3, 4.0, category="ML", site="south")],
    )
    assert collect_rows(
        trends.pivot_heatmap(trends.heatmaps(jobs, "2026-04"), "category_site"),
        "row_label",
    ) == [
        {"row_label": "ML", "north": 0, "south": 4},
        {"row_label": "WEB", "north": 5, "south": 0},
    ]
