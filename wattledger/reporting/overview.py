"""Panels of the overview dashboard, which covers all repositories and sites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.bands import higher_is_better, lower_is_better
from wattledger.functions.dates import (
    in_last_days,
    in_last_whole_days,
    month_label,
    utc_day,
)
from wattledger.functions.labels import stored_method
from wattledger.functions.numbers import percent
from wattledger.operators.ordered import with_row_number
from wattledger.operators.ranking import descending_order, top
from wattledger.operators.reshape import stack
from wattledger.reporting.views import job_energy_sort_order, job_energy, success_rate
from wattledger.schemas import COMPONENTS, ENERGY_COLUMN, RUN_ENERGY_COLUMN
from wattledger.sources.tables import filter_valid_rows

RECENT_DAYS = 30

# Equals 839 g per kWh, the carbon intensity of a coal-heavy grid. Pass your own grid's emission factor.
CO2_GRAMS_PER_JOULE = 0.000233

# Status colour thresholds for the headline metrics.
HEADLINE_BANDS = {
    "total_j": lower_is_better(yellow_from=10_000, red_from=50_000),
    "avg_j": lower_is_better(yellow_from=100, red_from=500),
    "co2_g": lower_is_better(yellow_from=5, red_from=20),
    "ebpf_pct": higher_is_better(yellow_from=30, green_from=60),
    "success_pct": higher_is_better(yellow_from=80, green_from=99),
}
LINEAGE_BANDS = higher_is_better(yellow_from=80, green_from=95)

_MEAN_ENERGY_SQL = f"try_divide(sum({ENERGY_COLUMN}), sum(measured))"


def job_totals(jobs: DataFrame, now: datetime) -> DataFrame:
    """Pre-aggregate valid jobs by day and dimensions. All panels except ``top_jobs`` accept this in place of the jobs.

    ``date`` is the group's latest timestamp, ``jobs`` its job count and ``measured`` its count of non-null energies.
    """
    dimensions = ("is_valid", "site", "arch", "category", "measurement_src")
    return (
        filter_valid_rows(jobs)
        .groupBy(
            *dimensions,
            utc_day().alias("day"),
            in_last_days(now, RECENT_DAYS).alias("is_recent"),
        )
        .agg(
            F.expr("max(date) as date"),
            F.expr(f"sum({ENERGY_COLUMN}) as {ENERGY_COLUMN}"),
            F.expr("count(*) as jobs"),
            F.expr(f"count({ENERGY_COLUMN}) as measured"),
        )
    )


def headline_figures(
    jobs: DataFrame,
    ingestion_log: DataFrame,
    now: datetime,
    co2_grams_per_joule: float = CO2_GRAMS_PER_JOULE,
) -> DataFrame:
    """Compute recent energy and CO2, all-time eBPF coverage and the last day's ingestion, with status colours."""
    is_recent = in_last_days(now, RECENT_DAYS)
    recent_energy = F.when(is_recent, F.col(ENERGY_COLUMN))
    energy = _ensure_totals(jobs).agg(
        F.sum(recent_energy).alias("total_j"),
        F.try_divide(
            F.sum(recent_energy), F.sum(F.when(is_recent, F.col("measured")))
        ).alias("avg_j"),
        F.coalesce(F.sum(F.when(is_recent, F.col("jobs"))), F.lit(0)).alias(
            "job_count"
        ),
        (F.sum(recent_energy) * co2_grams_per_joule).alias("co2_g"),
        percent(
            F.expr("sum(if(measurement_src = 'ebpf', jobs, 0))"), F.sum("jobs")
        ).alias("ebpf_pct"),
    )
    ingestion = (
        ingestion_log.where(in_last_days(now, 1, "run_at"))
        .selectExpr("sum(rows_ingested) as ingested", "sum(rows_rejected) as rejected")
        .withColumn("success_pct", success_rate())
    )
    metrics = energy.unpivot([], None, "metric", "value").unionByName(
        ingestion.unpivot([], None, "metric", "value")
    )
    statuses = [
        F.when(F.col("metric") == name, bands.label(F.col("value")))
        for name, bands in HEADLINE_BANDS.items()
    ]
    return metrics.withColumn("status", F.coalesce(*statuses))


def filter_values(jobs: DataFrame) -> DataFrame:
    """Return the sorted options for each dashboard filter. Invalid rows are included so users can search for them."""
    null_parent = F.lit(None).cast("string")
    dimensions = {
        name: (null_parent, F.col(name)) for name in ("site", "category", "repo_name")
    }
    dimensions["job_name"] = (F.col("repo_name"), F.col("job_name"))
    values = (
        jobs.select(stack(["dimension", "parent_repo", "value"], dimensions))
        .where("value is not null")
        .distinct()
    )
    return with_row_number(values, ["dimension", "parent_repo"], ["value"])


def energy_by_dimension(jobs: DataFrame, now: datetime) -> DataFrame:
    """Compute energy and job share per site (recent jobs only), per known architecture and per measurement method."""
    dimensions = {
        "site": F.when(in_last_days(now, RECENT_DAYS), F.col("site")),
        "arch": F.expr("nullif(arch, '')"),
        "measurement_src": stored_method(),
    }
    totals = (
        _ensure_totals(jobs)
        .select(
            stack(["dimension", "value"], dimensions), ENERGY_COLUMN, "jobs", "measured"
        )
        .where("value is not null")
        .groupBy("dimension", "value")
        .agg(
            F.expr(f"sum({ENERGY_COLUMN}) as total_j"),
            F.expr(f"{_MEAN_ENERGY_SQL} as avg_j"),
            F.expr("sum(jobs) as job_count"),
        )
    )
    total_job_count = F.sum("job_count").over(Window.partitionBy("dimension"))
    return totals.withColumn(
        "job_share_pct", percent(F.col("job_count"), total_job_count)
    )


def recent_daily_trends(
    jobs: DataFrame, readings: DataFrame, now: datetime
) -> DataFrame:
    """Compute daily energy totals per site and per component, and daily means per measurement method.

    The first day of the window is partial. It would distort the totals, so it is included only in the means.
    """
    is_whole_day = in_last_whole_days(now, RECENT_DAYS)
    columns = ["series", "counts", "label", "arch"]
    null_arch = F.lit(None).cast("string")
    job_series = {
        "site_total": (is_whole_day, F.col("site"), F.col("arch")),
        "method_mean": (F.lit(True), stored_method(), null_arch),
    }
    reading_series = {"component_total": (is_whole_day, F.col("component"), null_arch)}
    job_points, reading_points = (
        _ensure_totals(facts)
        .where(in_last_days(now, RECENT_DAYS))
        .select(stack(columns, series), "date", ENERGY_COLUMN, "measured")
        for facts, series in ((jobs, job_series), (readings, reading_series))
    )
    return (
        job_points.unionByName(reading_points)
        .where("counts")
        .groupBy("series", utc_day().alias("day"), "label", "arch")
        .agg(
            F.expr(
                f"if(series = 'method_mean', {_MEAN_ENERGY_SQL}, sum({ENERGY_COLUMN})) as energy_j"
            )
        )
    )


def monthly_category_energy(jobs: DataFrame) -> DataFrame:
    grouped = filter_valid_rows(jobs).groupBy(month_label().alias("month"), "category")
    return grouped.agg(F.expr(f"sum({ENERGY_COLUMN}) as energy_j"))


def job_component_power(readings: DataFrame) -> DataFrame:
    """Pivot mean power per job into one column per component. Null readings and empty cells default to 0."""
    component = F.col("component")
    conditions = {
        **{name: component == name for name in COMPONENTS},
        "other": ~component.isin(*COMPONENTS),
    }
    power = F.coalesce("avg_power_w", F.lit(0.0))
    means = [
        F.avg(F.when(condition, power)).alias(f"{name}_w")
        for name, condition in conditions.items()
    ]
    return filter_valid_rows(readings).groupBy("job_name").agg(*means).fillna(0.0)


def top_jobs(jobs: DataFrame, k: int = 10) -> DataFrame:
    return top(job_energy(jobs), job_energy_sort_order(), k)


def top_repositories(runs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` repositories by mean energy per run."""
    means = (
        filter_valid_rows(runs)
        .groupBy("repo_name")
        .agg(F.expr(f"avg({RUN_ENERGY_COLUMN}) as avg_j"), F.expr("count(*) as runs"))
    )
    return top(means, descending_order("avg_j", "repo_name"), k)


def lineage_quality(lineage: DataFrame) -> DataFrame:
    """Compute the percentage of parsed records that were inserted, per site and file type."""
    totals = lineage.groupBy("site", "file_type").agg(
        *[
            F.expr(f"sum(rows_{name}) as {name}")
            for name in ("parsed", "inserted", "invalid")
        ]
    )
    quality_pct = percent(F.col("inserted"), F.col("parsed"))
    return totals.withColumns(
        {"quality_pct": quality_pct, "status": LINEAGE_BANDS.label(quality_pct)}
    )


def _ensure_totals(facts: DataFrame) -> DataFrame:
    """Return ``job_totals`` output unchanged, or add per-row ``jobs`` and ``measured`` counts to valid fact rows."""
    if "measured" in facts.columns:
        return facts
    return filter_valid_rows(facts).withColumns(
        {"jobs": F.lit(1), "measured": F.col(ENERGY_COLUMN).isNotNull().cast("int")}
    )
