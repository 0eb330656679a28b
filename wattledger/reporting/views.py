"""The ten reporting views.

Each view takes unfiltered stored tables and uses only their valid rows. Non-finite measures are treated
as 0, sums and means ignore nulls, null grouping keys form their own groups, and results are not rounded.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.functions.bands import lower_is_better
from wattledger.functions.dates import (
    hour_start,
    in_last_days,
    month_start,
    utc_day,
    week_start,
)
from wattledger.functions.labels import stored_method
from wattledger.functions.numbers import percent, percent_change
from wattledger.operators.ordered import apply_window
from wattledger.operators.ranking import descending_order, with_top_k_rank
from wattledger.schemas import (
    COMPONENT_COLUMNS,
    ENERGY_COLUMN,
    HISTORY_ORDER,
    INGESTION_LOG,
    JOBS,
    LINEAGE,
    READINGS,
    RUN_ENERGY_COLUMN,
    RUNS,
)
from wattledger.sources.tables import read_table, read_tables, filter_valid_rows

BRANCH_KEYS = ("repo_name", "branch")
JOB_GROUP_KEYS = ("job_name", "repo_name", "site", "category", "measurement_src")

WEEKLY_CHANGE_BANDS = lower_is_better(yellow_from=0, red_from=10)
RUN_CHANGE_BANDS = lower_is_better(yellow_from=0, red_from=5)


def energy_aggregates() -> list[Column]:
    return [
        F.expr(f"sum({ENERGY_COLUMN}) as total_j"),
        F.expr(f"avg({ENERGY_COLUMN}) as avg_j"),
    ]


def daily_energy_by_site(jobs: DataFrame) -> DataFrame:
    return (
        filter_valid_rows(jobs)
        .groupBy(utc_day().alias("day"), "site", "arch")
        .agg(
            *energy_aggregates(),
            F.expr("count(*) as job_runs"),
            F.expr("sum(duration_s) as total_duration_s"),
        )
    )


def daily_energy_by_measurement(jobs: DataFrame) -> DataFrame:
    return (
        filter_valid_rows(jobs)
        .groupBy(
            utc_day().alias("day"), "site", stored_method().alias("measurement_src")
        )
        .agg(F.expr(f"sum({ENERGY_COLUMN}) as total_j"), F.expr("count(*) as job_runs"))
    )


def job_energy(jobs: DataFrame) -> DataFrame:
    """Aggregate energy and duration by ``JOB_GROUP_KEYS``."""
    return (
        filter_valid_rows(jobs)
        .groupBy(*JOB_GROUP_KEYS)
        .agg(
            *energy_aggregates(),
            F.expr("avg(duration_s) as avg_duration_s"),
            F.expr("count(*) as runs"),
        )
    )


def job_energy_sort_order() -> list[Column]:
    return descending_order("total_j", *JOB_GROUP_KEYS, decimals=6)


def top_jobs_energy(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Return ``job_energy`` with the top ``k`` rows by total energy ranked in ``top_rank``."""
    return with_top_k_rank(
        job_energy(jobs), JOB_GROUP_KEYS, job_energy_sort_order(), k, "top_rank"
    )


def daily_component_energy(readings: DataFrame) -> DataFrame:
    """Aggregate daily component energy. ``samples`` is a row count, and mean power is not duration-weighted."""
    return (
        filter_valid_rows(readings)
        .groupBy(utc_day().alias("day"), "site", "job_name", "component")
        .agg(
            F.expr(f"sum({ENERGY_COLUMN}) as total_j"),
            F.expr("avg(avg_power_w) as avg_power_w"),
            F.expr("count(*) as samples"),
        )
    )


def hourly_ingestion_totals(log: DataFrame) -> DataFrame:
    hourly_totals = log.groupBy(hour_start("run_at").alias("hour")).agg(
        F.expr("sum(files_collected) as files"),
        F.expr("sum(rows_ingested) as ingested"),
        F.expr("sum(rows_rejected) as rejected"),
        F.expr("sum(errors) as errors"),
    )
    return hourly_totals.withColumn("success_rate_pct", success_rate())


def success_rate() -> Column:
    return percent(F.col("ingested"), F.col("ingested") + F.col("rejected"))


def hourly_ingestion_health(log: DataFrame, now: datetime) -> DataFrame:
    return hourly_ingestion_totals(log).withColumn(
        "in_last_week", in_last_days(now, 7, "hour").eqNullSafe(True)
    )


def monthly_job_energy(jobs: DataFrame) -> DataFrame:
    group_keys = ("repo_name", "project_name", "category", "site", "job_name")
    avg_exprs = [
        F.expr(f"avg({name}) as avg_{name}")
        for name in (*COMPONENT_COLUMNS, "duration_s")
    ]
    return (
        filter_valid_rows(jobs)
        .groupBy(
            month_start().alias("month"),
            *group_keys,
            stored_method().alias("measurement_src"),
        )
        .agg(*energy_aggregates(), *avg_exprs, F.expr("count(*) as runs"))
    )


def run_commit_history(
    runs: DataFrame, jobs: DataFrame, same_site: bool = False
) -> DataFrame:
    """Join each run to its job totals.

    The join key is ``pipeline_id`` alone unless ``same_site`` is set, so by default a run mirrored at two
    sites includes the jobs of both. Jobs are pre-aggregated to one row per join key.
    """
    join_keys = ["pipeline_id", "site"] if same_site else ["pipeline_id"]
    job_totals = (
        filter_valid_rows(jobs)
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) as job_count"),
            F.expr("avg(duration_s) as avg_job_duration_s"),
            *[
                F.expr(f"sum({name}) as total_{name}")
                for name in ("cpu_j", "ram_j", "gpu_j")
            ],
        )
    )
    run_columns = (
        "date",
        "pipeline_id",
        "commit_id",
        *BRANCH_KEYS,
        "trigger",
        RUN_ENERGY_COLUMN,
        "site",
        "measurement_src",
    )
    joined = (
        filter_valid_rows(runs)
        .withColumn("measurement_src", stored_method())
        .join(job_totals, join_keys, "left")
    )
    return joined.select(*run_columns, *job_totals.columns[len(join_keys) :]).fillna(
        0, "job_count"
    )


def run_changes(runs: DataFrame) -> DataFrame:
    """Compare each run with the previous run on its branch, dropping rows where the previous energy is null."""

    def with_previous_run(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_columns = {
            f"prev_{name}": F.lag(name).over(window)
            for name in ("commit_id", *RUNS.key)
        }
        return df.withColumns(
            {"prev_j": F.lag("current_j").over(window), **lag_columns}
        )

    valid_runs = filter_valid_rows(runs).selectExpr(
        *BRANCH_KEYS, *HISTORY_ORDER, "commit_id", f"{RUN_ENERGY_COLUMN} as current_j"
    )
    current = F.col("current_j")
    previous = F.col("prev_j")
    return (
        apply_window(
            valid_runs, BRANCH_KEYS, HISTORY_ORDER, with_previous_run, before=1
        )
        .where(previous.isNotNull())
        .withColumns(
            {
                "delta_j": current - previous,
                "delta_pct": percent_change(current, previous),
            }
        )
    )


def commit_energy_delta(runs: DataFrame) -> DataFrame:
    return run_changes(runs).select(
        "pipeline_id",
        "site",
        "commit_id",
        *BRANCH_KEYS,
        "date",
        "current_j",
        "prev_j",
        "delta_j",
        "delta_pct",
    )


def job_structure_evolution(jobs: DataFrame) -> DataFrame:
    return (
        filter_valid_rows(jobs)
        .groupBy(utc_day().alias("day"), "repo_name")
        .agg(
            F.expr("count(distinct job_name) as distinct_jobs"),
            F.expr("count(*) as total_runs"),
            *energy_aggregates(),
            F.expr("avg(duration_s) as avg_duration_s"),
        )
    )


def weekly_energy_delta(jobs: DataFrame) -> DataFrame:
    """Compare each week's energy with the previous week that has jobs. The window input is one row per week."""
    weekly_totals = (
        filter_valid_rows(jobs)
        .groupBy(week_start().alias("week_start"))
        .agg(F.expr(f"sum({ENERGY_COLUMN}) as total_j"))
    )
    return (
        weekly_totals.withColumn(
            "prev_j", F.lag("total_j").over(Window.orderBy("week_start"))
        )
        .withColumn("delta_pct", percent_change(F.col("total_j"), F.col("prev_j")))
        .withColumn("status", WEEKLY_CHANGE_BANDS.label(F.col("delta_pct")))
    )


def register_views(spark: SparkSession, data_dir: str, now: datetime) -> list[str]:
    """Register the reporting views and the lineage table as temporary views and return their names.

    Each view reads only the files that existed at registration time. Registering again replaces it.
    """
    jobs, readings, runs = read_tables(spark, data_dir, JOBS, READINGS, RUNS)
    views = {
        "daily_energy_by_site": daily_energy_by_site(jobs),
        "daily_energy_by_measurement": daily_energy_by_measurement(jobs),
        "top_jobs_energy": top_jobs_energy(jobs),
        "daily_component_energy": daily_component_energy(readings),
        "hourly_ingestion_health": hourly_ingestion_health(
            read_table(spark, data_dir, INGESTION_LOG), now
        ),
        "monthly_job_energy": monthly_job_energy(jobs),
        "run_commit_history": run_commit_history(runs, jobs),
        "commit_energy_delta": commit_energy_delta(runs),
        "job_structure_evolution": job_structure_evolution(jobs),
        "weekly_energy_delta": weekly_energy_delta(jobs),
        LINEAGE.name: read_table(spark, data_dir, LINEAGE),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def count_view_rows(spark: SparkSession, view_names: list[str]) -> DataFrame:
    """Count the rows of each registered view using Spark SQL."""
    counts = [
        spark.sql(f"select '{name}' as view_name, count(*) as row_count from {name}")
        for name in view_names
    ]
    return reduce(DataFrame.unionByName, counts)
