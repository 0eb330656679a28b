"""Data quality and summary reports on the cleaned jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.cleaning.jobs import RECORD_ORDER
from wattledger.cleaning.series import zero_streaks, zscore_outliers
from wattledger.functions.bands import lower_is_better
from wattledger.functions.labels import UNKNOWN_CATEGORY, UNKNOWN_METHOD
from wattledger.functions.numbers import percent
from wattledger.schemas import ENERGY_COLUMN, JOB_MEASURES, MEASUREMENT_METHODS

# Maps each quality metric to the SQL predicate for the rows it counts.
QUALITY_METRICS = {
    "total": "true",
    "null_energy": f"{ENERGY_COLUMN} is null",
    "zero_energy": f"{ENERGY_COLUMN} = 0",
    "zero_suspect": "zero_suspect",
    "msrc_unknown": f"measurement_src = '{UNKNOWN_METHOD}'",
    "cat_unknown": f"category = '{UNKNOWN_CATEGORY}'",
    "null_dates": "date is null",
}
QUALITY_BANDS = lower_is_better(yellow_from=5, red_from=20)

_SUMMARY_SCHEMA = "site string, category string, measurement_src string, month string, total_j double, avg_j double, jobs bigint"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def quality_report(clean: DataFrame) -> DataFrame:
    """Return the row count, percentage and green/yellow/red status for each quality metric."""
    counts = clean.selectExpr(
        "greatest(count(*), 1) as all_rows",
        *[
            f"count_if({predicate}) as {name}"
            for name, predicate in QUALITY_METRICS.items()
        ],
    )
    pct = percent(F.col("row_count"), F.col("all_rows"))
    metrics = counts.unpivot("all_rows", list(QUALITY_METRICS), "metric", "row_count")
    return metrics.withColumns({"pct": pct, "status": QUALITY_BANDS.label(pct)}).drop(
        "all_rows"
    )


def anomaly_report(clean: DataFrame) -> DataFrame:
    """Count negative values, outliers and zero-streak rows per measure. Scans ``clean`` several times."""
    negative_counts = clean.selectExpr(
        *[f"count_if({name} < 0) as {name}" for name in JOB_MEASURES]
    )
    streaks = zero_streaks(clean, JOB_MEASURES, ["job_name"], RECORD_ORDER)
    counts = {
        "negative": negative_counts.unpivot([], None, "measure", "rows"),
        "outlier": zscore_outliers(clean, JOB_MEASURES, keep=[])
        .groupBy("measure")
        .agg(F.expr("count(*) as rows")),
        "zero_streak": streaks.groupBy("measure").agg(
            F.expr("sum(streak_rows) as rows")
        ),
    }
    labelled = [
        df.selectExpr("measure", f"'{name}' as anomaly", "rows as row_count")
        for name, df in counts.items()
    ]
    anomalies = reduce(DataFrame.unionByName, labelled).where("row_count > 0")
    return anomalies.withColumn(
        "anomaly_total", F.sum("row_count").over(Window.partitionBy("anomaly"))
    )


def cleaning_funnel(records: DataFrame, clean: DataFrame) -> DataFrame:
    """Return one row with raw, clean and dropped counts, plus the cleaned data's energy, date range, sites and methods."""
    stats = clean.selectExpr(
        "count(*) as clean_rows",
        f"coalesce(sum({ENERGY_COLUMN}), 0) / 1000 as total_kj",
        "min(date) as first_date",
        "max(date) as last_date",
        "bigint(size(collect_set(site))) as site_count",
        "array_join(sort_array(collect_set(site)), ',') as sites",
        *[
            f"count_if(measurement_src = '{method}') as {method}_rows"
            for method in (*MEASUREMENT_METHODS, UNKNOWN_METHOD)
        ],
    )
    return stats.withColumn("raw_rows", records.agg(F.count("*")).scalar()).select(
        "raw_rows",
        "clean_rows",
        F.expr("raw_rows - clean_rows as dropped_rows"),
        *stats.columns[1:],
        percent(F.col("ebpf_rows"), F.col("clean_rows")).alias("ebpf_pct"),
    )


def monthly_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("site", "category", "measurement_src", "month").agg(
        F.expr(f"sum({ENERGY_COLUMN}) as total_j"),
        F.expr(f"avg({ENERGY_COLUMN}) as avg_j"),
        F.expr("count(*) as jobs"),
    )


def write_monthly_summary(clean: DataFrame, folder: str) -> None:
    """Write ``monthly_summary`` to a new directory as spreadsheet-compatible CSV with a header."""
    monthly_summary(clean).write.options(**_CSV_OPTIONS).csv(folder)


def read_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported summary. Labels are never null, so empty fields are read as empty strings."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .csv(folder, _SUMMARY_SCHEMA, multiLine=True)
        .fillna("")
    )
