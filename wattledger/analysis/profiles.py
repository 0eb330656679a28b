"""Energy profiles of sites, jobs, repositories, categories and runs.

``jobs`` arguments accept usable or cleaned jobs. Medians are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.bands import Bands
from wattledger.functions.energy import zero_suspect
from wattledger.functions.labels import short_repo_name
from wattledger.functions.numbers import argmax, percent
from wattledger.operators.checkpoints import materialize
from wattledger.operators.joins import null_safe_join
from wattledger.operators.quantiles import quantiles
from wattledger.operators.ranking import descending_order, with_top_k_rank, top
from wattledger.operators.reshape import grand_total, stack
from wattledger.schemas import COMPONENTS, ENERGY_COLUMN, RUN_ENERGY_COLUMN
from wattledger.settings import ORGANISATION_PREFIX
from wattledger.sources.tables import filter_valid_rows

SUMMARY_COLUMNS = ("total_j", "avg_j", "median_j", "std_j", "job_runs")

# Thresholds for the coefficient of variation.
VARIABILITY_BANDS = Bands(("low", "medium", "high"), (0.5, 1.0), edge_is_below=True)


def summarize_energy(
    jobs: DataFrame,
    group_by: Sequence[str],
    energy_column: str = ENERGY_COLUMN,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate energy per group into ``SUMMARY_COLUMNS``, followed by ``extra_aggs``."""
    stats = jobs.groupBy(*group_by).agg(
        F.expr(f"sum({energy_column}) as total_j"),
        F.expr(f"avg({energy_column}) as avg_j"),
        F.expr(f"stddev_samp({energy_column}) as std_j"),
        F.expr("count(*) as job_runs"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
    medians = quantiles(jobs, group_by, energy_column, {"median_j": 0.5})
    return null_safe_join(stats, medians, group_by).select(
        *group_by, *SUMMARY_COLUMNS, *extra_aggs
    )


def site_and_arch_stats(jobs: DataFrame) -> DataFrame:
    """Rank sites and architectures separately by mean energy per job, lowest first."""
    stacked = jobs.select(
        stack(["dimension", "value"], {"site": F.col("site"), "arch": F.col("arch")}),
        "*",
    )
    summary = summarize_energy(
        stacked, ["dimension", "value"], total_duration_s=F.sum("duration_s")
    )
    efficiency_window = Window.partitionBy("dimension").orderBy(
        "avg_j", F.asc_nulls_last("value")
    )
    return summary.withColumn("efficiency_rank", F.row_number().over(efficiency_window))


def rank_jobs(
    jobs: DataFrame, mean_top_k: int = 10, median_top_k: int = 8
) -> DataFrame:
    """Return the top job names by mean energy and by median energy."""
    summary = materialize(
        summarize_energy(jobs, ["job_name"], any_zero_suspect=F.bool_or(zero_suspect()))
    )

    def build_ranking(name: str, metric: str, k: int) -> DataFrame:
        top_jobs = top(summary, descending_order(metric, "job_name", decimals=6), k)
        return top_jobs.select(
            F.lit(name).alias("ranking"), "position", *summary.columns
        )

    return build_ranking("mean", "avg_j", mean_top_k).unionByName(
        build_ranking("median", "median_j", median_top_k)
    )


def repo_profile(jobs: DataFrame, prefix: str = ORGANISATION_PREFIX) -> DataFrame:
    """Return each repository's energy statistics, share of total energy, variability and dominant component."""
    dominant_component = argmax(
        {component: F.sum(f"{component}_j") for component in COMPONENTS}
    )
    summary = summarize_energy(
        jobs,
        ["repo_name"],
        avg_duration_s=F.avg("duration_s"),
        dominant_component=dominant_component,
    )
    cv = F.expr("std_j / (avg_j + 1e-9)")
    return summary.select(
        "repo_name",
        short_repo_name(F.col("repo_name"), prefix).alias("repo_short"),
        *SUMMARY_COLUMNS,
        "avg_duration_s",
        _energy_share(jobs),
        cv.alias("cv"),
        VARIABILITY_BANDS.label(F.coalesce(cv, F.lit(0.0))).alias("variability"),
        "dominant_component",
    )


def category_profile(jobs: DataFrame) -> DataFrame:
    """Return each category's energy statistics, repository count and share of total energy."""
    return summarize_energy(
        jobs, ["category"], n_projects=F.count_distinct("repo_name")
    ).select("*", _energy_share(jobs))


def component_mix(jobs: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each component's energy and share per repository, per category and overall.

    The overall mix uses the component readings, which cover more components than the job
    table has columns for. It falls back to the jobs if there are no valid readings.
    """
    null_string = F.lit(None).cast("string")
    valid_readings = filter_valid_rows(readings).select(
        F.lit("all").alias("scope"),
        null_string.alias("value"),
        "component",
        F.coalesce(ENERGY_COLUMN, F.lit(0.0)).alias(ENERGY_COLUMN),
    )
    scopes = {"repo": F.col("repo_name"), "category": F.col("category")}
    if valid_readings.isEmpty():
        scopes["all"] = null_string
    mix = (
        jobs.select(stack(["scope", "value"], scopes), "*")
        .groupBy("scope", "value")
        .agg(
            *[F.expr(f"sum({component}_j) as {component}") for component in COMPONENTS]
        )
        .unpivot(["scope", "value"], None, "component", "energy_j")
        .unionByName(
            valid_readings.groupBy("scope", "value", "component").agg(
                F.sum(ENERGY_COLUMN).alias("energy_j")
            )
        )
    )
    group_total = F.sum("energy_j").over(Window.partitionBy("scope", "value"))
    return mix.withColumn("share_pct", percent(F.col("energy_j"), group_total))


def run_energy_stats(runs: DataFrame, k: int = 10) -> DataFrame:
    """Aggregate run energy per repository, per trigger and overall, ranking the top ``k`` repositories by mean."""
    group_by = ["scope", "value"]
    scopes = {
        "repo": F.col("repo_name"),
        "trigger": F.col("trigger"),
        "all": F.lit(None).cast("string"),
    }
    stacked = filter_valid_rows(runs).select(stack(group_by, scopes), RUN_ENERGY_COLUMN)
    stats = summarize_energy(
        stacked,
        group_by,
        RUN_ENERGY_COLUMN,
        min_j=F.min(RUN_ENERGY_COLUMN),
        max_j=F.max(RUN_ENERGY_COLUMN),
    ).selectExpr(
        *group_by,
        "job_runs as runs",
        "avg_j",
        "median_j",
        "min_j",
        "max_j",
        "max_j - min_j as range_j",
    )
    return with_top_k_rank(
        stats,
        group_by,
        descending_order("avg_j", "value"),
        k,
        "top_rank",
        among=F.col("scope") == "repo",
    )


def _energy_share(jobs: DataFrame) -> Column:
    return percent(F.col("total_j"), grand_total(jobs, ENERGY_COLUMN)).alias(
        "energy_share_pct"
    )
