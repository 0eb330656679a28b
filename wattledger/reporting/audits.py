"""Audit reports that cross-check runs, jobs and component readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import month_label
from wattledger.operators.checkpoints import materialize
from wattledger.operators.joins import join_lookup
from wattledger.operators.ranking import descending_order, top_per_group
from wattledger.operators.reshape import stack
from wattledger.reporting.views import BRANCH_KEYS, run_changes
from wattledger.schemas import ENERGY_COLUMN, RUN_ENERGY_COLUMN, RUNS
from wattledger.sources.tables import filter_valid_rows

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def reconcile_grains(
    runs: DataFrame, jobs: DataFrame, readings: DataFrame
) -> DataFrame:
    """Reconcile run, job and component energy totals per run and site, and count unmatched rows.

    The tables are unioned and aggregated twice, per job execution and then per run, to avoid joins.
    """
    grains = {
        "run": runs.withColumns(
            {
                "job_name": F.lit(None).cast("string"),
                ENERGY_COLUMN: F.col(RUN_ENERGY_COLUMN),
            }
        ),
        "job": jobs,
        "component": readings,
    }
    execution_key = (*RUNS.key, "job_name", "date")
    grain_dfs = [
        filter_valid_rows(df).selectExpr(
            *execution_key, f"'{grain}' as grain", ENERGY_COLUMN
        )
        for grain, df in grains.items()
    ]
    executions = (
        reduce(DataFrame.unionByName, grain_dfs)
        .where("pipeline_id != ''")
        .groupBy(*execution_key)
        .agg(
            *[
                F.expr(f"count_if(grain = '{grain}') as {grain}_rows")
                for grain in grains
            ],
            *[
                F.expr(
                    f"sum({ENERGY_COLUMN}) filter (where grain = '{grain}') as {grain}_j"
                )
                for grain in grains
            ],
        )
    )
    return executions.groupBy(*RUNS.key).agg(
        *[F.expr(f"sum({grain}_rows) as {grain}_rows") for grain in grains],
        F.expr("sum(run_j) as run_j"),
        F.expr("sum(job_j) as jobs_j"),
        F.expr("sum(component_j) as components_j"),
        F.expr("sum(if(component_rows = 0, job_rows, 0)) as jobs_without_components"),
        F.expr("sum(if(job_rows = 0, component_rows, 0)) as components_without_job"),
    )


def explain_regressions(
    runs: DataFrame, jobs: DataFrame, min_increase_pct: float = 5.0
) -> DataFrame:
    """Find the job with the largest energy increase in each run that regressed from the previous run on its branch."""
    regressions = materialize(
        run_changes(runs).where(f"prev_j > 0 and delta_pct >= {min_increase_pct}D")
    )
    run_keys_by_sign = {
        1: (F.col("pipeline_id"), F.col("site")),
        -1: (F.col("prev_pipeline_id"), F.col("prev_site")),
    }
    signed_runs = regressions.select("id", stack(["sign", *RUNS.key], run_keys_by_sign))
    job_energy = filter_valid_rows(jobs).selectExpr(
        *RUNS.key, "job_name", f"coalesce({ENERGY_COLUMN}, 0D) as energy_j"
    )
    job_deltas = (
        join_lookup(job_energy, signed_runs, RUNS.key, "inner")
        .groupBy("id", "job_name")
        .agg(F.expr("round(sum(sign * energy_j), 6) as job_growth_j"))
    )
    top_contributors = top_per_group(
        job_deltas, ["id"], descending_order("job_growth_j", "job_name"), 1
    )
    return regressions.join(top_contributors, "id", "left").select(
        *RUNS.key,
        *BRANCH_KEYS,
        "commit_id",
        "prev_commit_id",
        "delta_pct",
        "job_name",
        "job_growth_j",
    )


def estimate_distinct_activity(readings: DataFrame) -> DataFrame:
    """Estimate distinct run, commit and job counts per repository and month, and at each coarser cube level.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels.
    """
    columns_by_metric = {
        "distinct_runs": "pipeline_id",
        "distinct_commits": "commit_id",
        "distinct_jobs": "job_name",
    }
    sketches = (
        filter_valid_rows(readings)
        .groupBy("repo_name", month_label().alias("month"))
        .agg(
            F.expr("count(*) as row_count"),
            *[
                F.expr(
                    f"hll_sketch_agg(nullif({column}, ''), {_SKETCH_PRECISION}) as {name}"
                )
                for name, column in columns_by_metric.items()
            ],
        )
    )
    estimates = sketches.cube("repo_name", "month").agg(
        F.expr(
            "array('repo_month', 'repo', 'month', 'all')[int(grouping_id())] as level"
        ),
        F.expr("sum(row_count) as row_count"),
        *[
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) as {name}")
            for name in columns_by_metric
        ],
    )
    return estimates.select(
        "level", "repo_name", "month", "row_count", *columns_by_metric
    )


def summarize_mirrored_jobs(jobs: DataFrame) -> DataFrame:
    """Summarize energy double-counted when several sites report the same execution, per repository and month.

    Rows with the same run, job, start time and energy are duplicates, unless the run has no id. Null energy counts as 0.
    """
    valid_jobs = filter_valid_rows(jobs).withColumn(
        ENERGY_COLUMN, F.coalesce(ENERGY_COLUMN, F.lit(0.0))
    )
    execution_key = (
        "repo_name",
        "pipeline_id",
        "job_name",
        "date",
        ENERGY_COLUMN,
        F.expr("if(pipeline_id = '', id, null)"),
    )
    executions = valid_jobs.groupBy(*execution_key).agg(
        F.expr("count(*) as reports"), F.expr("collect_set(site) as sites")
    )
    mirror_sites_sql = "array_sort(array_distinct(flatten(collect_set(if(size(sites) > 1, sort_array(sites), null)))))"
    return executions.groupBy("repo_name", month_label().alias("month")).agg(
        F.expr("sum(reports) as reported_jobs"),
        F.expr("count(*) as executions"),
        F.expr("count_if(size(sites) > 1) as mirrored_executions"),
        F.expr(f"sum({ENERGY_COLUMN} * reports) as reported_j"),
        F.expr(f"sum({ENERGY_COLUMN}) as distinct_j"),
        F.expr(f"sum({ENERGY_COLUMN} * (reports - 1)) as surplus_j"),
        F.expr(f"array_join({mirror_sites_sql}, ',') as mirror_sites"),
    )
