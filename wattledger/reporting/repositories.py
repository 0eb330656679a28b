"""History dashboard panels. Each covers all repositories and includes a ``repo_name`` column."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.dates import in_last_days, utc_day
from wattledger.functions.energy import zero_suspect
from wattledger.operators.ranking import descending_order, top_per_group
from wattledger.operators.reshape import stack
from wattledger.reporting.views import RUN_CHANGE_BANDS, run_changes, run_commit_history
from wattledger.schemas import ENERGY_COLUMN, HISTORY_ORDER, RUN_ENERGY_COLUMN
from wattledger.sources.tables import filter_valid_rows, zero_non_finite_measures

HISTORY_DAYS = 90


def commit_timeline(runs: DataFrame) -> DataFrame:
    return filter_valid_rows(runs).select(
        "repo_name", "date", "commit_id", "branch", "trigger", RUN_ENERGY_COLUMN
    )


def top_commits(runs: DataFrame, jobs: DataFrame, k: int = 20) -> DataFrame:
    """Return each repository's top ``k`` commit runs by energy, with job counts. Mirrored runs are merged."""
    run_keys = ("date", "commit_id", "branch", "trigger")
    commit_runs = (
        run_commit_history(runs, jobs)
        .groupBy("repo_name", *run_keys, F.col(RUN_ENERGY_COLUMN).alias("energy_j"))
        .agg(F.expr("sum(job_count) as jobs"))
    )
    return top_per_group(
        commit_runs, ["repo_name"], descending_order("energy_j", *run_keys), k
    ).select(
        "repo_name",
        "position",
        "commit_id",
        "branch",
        utc_day().alias("run_date"),
        "trigger",
        "energy_j",
        "jobs",
    )


def recent_changes(runs: DataFrame, k: int = 10) -> DataFrame:
    """Return each repository's latest ``k`` energy deltas, positive or negative, between runs on a branch."""
    latest = top_per_group(
        run_changes(runs),
        ["repo_name"],
        [F.desc(column) for column in HISTORY_ORDER],
        k,
    )
    status = RUN_CHANGE_BANDS.label(F.col("delta_pct")).alias("status")
    return latest.select(
        "repo_name",
        "position",
        "commit_id",
        "branch",
        "date",
        "delta_j",
        "delta_pct",
        status,
    )


def daily_trends(jobs: DataFrame, readings: DataFrame, now: datetime) -> DataFrame:
    """Compute daily means of job energy, job duration and component power, and daily counts of suspect zeros.

    Suspect zeros indicate a meter fault, so their count includes invalid jobs.
    """
    is_recent = in_last_days(now, HISTORY_DAYS)
    columns = ["series", "counts", "label", "value"]
    job_series = {
        "job_energy": (F.col("is_valid"), F.col("job_name"), F.col(ENERGY_COLUMN)),
        "job_duration": (F.col("is_valid"), F.col("job_name"), F.col("duration_s")),
        "zero_suspects": (F.col("is_suspect"), F.lit("all"), F.lit(1.0)),
    }
    reading_series = {
        "component_power": (F.lit(True), F.col("component"), F.col("avg_power_w"))
    }
    flagged_jobs = zero_non_finite_measures(
        jobs.withColumn("is_suspect", zero_suspect())
    )
    job_points = flagged_jobs.where(is_recent).select(
        "repo_name", "date", stack(columns, job_series)
    )
    reading_points = (
        filter_valid_rows(readings)
        .where(is_recent)
        .select("repo_name", "date", stack(columns, reading_series))
    )
    return (
        job_points.unionByName(reading_points)
        .where("counts")
        .groupBy("repo_name", "series", utc_day().alias("day"), "label")
        .agg(F.expr("if(series = 'zero_suspects', sum(value), avg(value)) as value"))
    )


def trigger_and_branch_energy(jobs: DataFrame, max_branches: int = 10) -> DataFrame:
    """Return each repository's energy per trigger and top branches by energy. Null triggers default to ``auto``."""

    def aggregate_by(dimension: str, value_expr: str) -> DataFrame:
        return (
            filter_valid_rows(jobs)
            .groupBy(
                "repo_name",
                F.lit(dimension).alias("dimension"),
                F.expr(f"{value_expr} as value"),
            )
            .agg(F.expr(f"sum({ENERGY_COLUMN}) as total_j"), F.expr("count(*) as runs"))
        )

    sort_order = descending_order("total_j", "value", decimals=6)
    position = F.row_number().over(Window.partitionBy("repo_name").orderBy(*sort_order))
    trigger_totals = aggregate_by("trigger", "coalesce(trigger, 'auto')").withColumn(
        "position", position
    )
    return trigger_totals.unionByName(
        top_per_group(
            aggregate_by("branch", "branch"), ["repo_name"], sort_order, max_branches
        )
    )
