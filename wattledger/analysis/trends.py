"""Monthly, weekly, daily and hourly energy trends. ``jobs`` are usable or cleaned jobs; months are ``yyyy-MM``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.dates import (
    in_month,
    month_label,
    utc_day,
    utc_hour,
    week_start,
)
from wattledger.functions.numbers import percent_change
from wattledger.operators.checkpoints import materialize
from wattledger.operators.joins import null_safe_join
from wattledger.operators.ranking import descending_order
from wattledger.operators.reshape import cross_join_labels, stack, fill_missing_dates
from wattledger.schemas import ENERGY_COLUMN, MEASUREMENT_METHODS

# The ``heatmaps`` matrices aggregated by mean; the others are summed.
_MEAN_MATRICES = ("job_hour", "site_method")


def monthly_category_trend(jobs: DataFrame) -> DataFrame:
    """Return energy for every month and category, with the monthly total and its month-over-month change."""
    category_totals = materialize(
        jobs.groupBy(month_label().alias("month"), "category").agg(
            F.sum(ENERGY_COLUMN).alias("energy_j")
        )
    )
    total = F.col("month_total_j")
    monthly_totals = (
        category_totals.groupBy("month")
        .agg(F.sum("energy_j").alias("month_total_j"))
        .withColumn(
            "month_change_pct",
            percent_change(total, F.lag(total).over(Window.orderBy("month"))),
        )
    )
    grid = cross_join_labels(
        category_totals.select("category").distinct(), monthly_totals
    )
    return null_safe_join(grid, category_totals, ["month", "category"]).selectExpr(
        "month",
        "category",
        "coalesce(energy_j, 0D) as energy_j",
        "month_total_j",
        "month_change_pct",
    )


def compare_months(jobs: DataFrame, first_month: str, second_month: str) -> DataFrame:
    """Compare each job name's execution count and mean energy between two months."""
    aggregates = []
    for prefix, month in (("first", first_month), ("second", second_month)):
        energy = F.when(in_month(month), F.col(ENERGY_COLUMN))
        aggregates += [
            F.count(energy).alias(f"{prefix}_runs"),
            F.avg(energy).alias(f"{prefix}_avg_j"),
        ]
    return jobs.groupBy("job_name").agg(*aggregates)


def month_breakdown(jobs: DataFrame, month: str, max_repos: int = 8) -> DataFrame:
    """Sum one month's energy overall, by day (including idle days), trigger and category, and for the top repositories."""
    sections = {
        "total": F.lit(month),
        "day": utc_day().cast("string"),
        "repo": F.col("repo_name"),
        "trigger": F.col("trigger"),
        "category": F.col("category"),
    }
    totals = materialize(
        jobs.where(in_month(month))
        .select(stack(["section", "label"], sections), ENERGY_COLUMN)
        .groupBy("section", "label")
        .agg(F.sum(ENERGY_COLUMN).alias("energy_j"), F.count("*").alias("jobs"))
    )
    daily_totals = fill_missing_dates(
        totals.where("section = 'day'").selectExpr(
            "date(label) as day", "energy_j", "jobs"
        ),
        "day",
    )
    top_repos = (
        totals.where("section = 'repo'")
        .orderBy(*descending_order("energy_j", "label"))
        .limit(max_repos)
    )
    return (
        totals.where("section not in ('day', 'repo')")
        .unionByName(
            daily_totals.selectExpr(
                "'day' as section", "string(day) as label", "energy_j", "jobs"
            ).fillna(0)
        )
        .unionByName(top_repos)
    )


def heatmaps(jobs: DataFrame, month: str) -> DataFrame:
    """Build four dense energy matrices, one row per cell. Only ``hour_site`` is filtered to ``month``."""
    hour = F.lpad(utc_hour().cast("string"), 2, "0")
    site = F.col("site")
    include_all = F.lit(True)
    matrices = {
        "job_hour": (F.col("job_name"), hour, include_all),
        "hour_site": (hour, site, in_month(month)),
        "category_site": (F.col("category"), site, include_all),
        "site_method": (
            site,
            F.col("measurement_src"),
            F.col("measurement_src").isin(*MEASUREMENT_METHODS),
        ),
    }
    cell_key = ["matrix", "row_label", "column_label"]
    energy = F.when(
        F.col("matrix").isin(*_MEAN_MATRICES), F.avg(ENERGY_COLUMN)
    ).otherwise(F.sum(ENERGY_COLUMN))
    cells = materialize(
        jobs.select(stack([*cell_key, "counts"], matrices), ENERGY_COLUMN)
        .where("counts")
        .groupBy(*cell_key)
        .agg(energy.alias("energy_j"), F.count("*").alias("jobs"))
    )
    # Column labels (hours, sites or methods) are the low-cardinality axis of each matrix.
    column_labels = cells.selectExpr("matrix as column_matrix", "column_label")
    grid = cross_join_labels(
        cells.select("matrix", "row_label").distinct(), column_labels
    ).where("matrix = column_matrix")
    return null_safe_join(grid.select(*cell_key), cells, cell_key).fillna(0)


def pivot_heatmap(cells: DataFrame, matrix: str) -> DataFrame:
    """Pivot one ``heatmaps`` matrix to wide format for plotting."""
    return (
        cells.where(F.col("matrix") == matrix)
        .groupBy("row_label")
        .pivot("column_label")
        .sum("energy_j")
    )


def weekly_series(jobs: DataFrame) -> DataFrame:
    """Return weekly energy per repository, plus an overall series with missing weeks filled."""
    by_repo = materialize(
        jobs.groupBy("repo_name", week_start().alias("week_start")).agg(
            F.sum(ENERGY_COLUMN).alias("total_j"), F.count("*").alias("jobs")
        )
    )
    weekly_totals = by_repo.groupBy("week_start").agg(
        F.expr("sum(total_j) as total_j"), F.expr("sum(jobs) as jobs")
    )
    overall = (
        fill_missing_dates(weekly_totals, "week_start", step_days=7)
        .fillna(0)
        .withColumn("scope", F.lit("all"))
    )
    combined = by_repo.withColumn("scope", F.lit("repo")).unionByName(
        overall, allowMissingColumns=True
    )
    return combined.selectExpr(
        "scope",
        "repo_name",
        "week_start",
        "date_add(week_start, 6) as week_end",
        "total_j",
        "try_divide(total_j, jobs) as avg_j",
        "jobs",
    )
