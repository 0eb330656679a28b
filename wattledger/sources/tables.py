"""Readers for the Parquet tables in a data directory, and row filters shared by reports."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.numbers import zero_if_missing, zero_if_non_finite
from wattledger.schemas import ENERGY_COLUMN, JOB_MEASURES, JOBS, MAX_ENERGY_J, Table
from wattledger.sources.buckets import list_data_dirs
from wattledger.sources.versions import VersionedFolder


def get_table_versions(
    spark: SparkSession, data_dir: str, table: Table
) -> VersionedFolder:
    """Return the versioned folder that stores a table's rewrites, such as repairs."""
    return VersionedFolder(spark, f"{data_dir}/{table.name}.rewrites")


def resolve_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the path of the table's latest rewrite, falling back to ``<data_dir>/<name>.parquet``."""
    latest_version = get_table_versions(spark, data_dir, table).current()
    return latest_version.path if latest_version else f"{data_dir}/{table.name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    buckets: Collection[int] | None = None,
) -> DataFrame:
    """Read a table with its declared schema. Columns missing from older files are null.

    If ``buckets`` is given, the result includes at least those buckets but may contain other rows.
    """
    paths = list_data_dirs(spark, resolve_table_path(spark, data_dir, table), buckets)
    return (
        spark.read.schema(table.schema).parquet(*paths)
        if paths
        else create_empty_df(spark, table.schema)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers (e.g. model scores) from a literal, avoiding Python workers."""
    column_names = [field.split()[0] for field in schema.split(",")]
    json_literal = F.lit(
        json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(json_literal, f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema."""
    return create_literal_df(spark, [], schema).limit(0)


def zero_non_finite_measures(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with 0 in every double column, preserving nulls."""
    return df.withColumns(
        {
            name: zero_if_non_finite(name)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows flagged as valid for reporting, with non-finite measures set to 0."""
    return zero_non_finite_measures(df.where("is_valid"))


def filter_usable_jobs(jobs: DataFrame) -> DataFrame:
    """Return valid jobs with plausible energy for analysis and modelling, filling missing measures with 0."""
    filled_jobs = jobs.where("is_valid").withColumns(
        {name: zero_if_missing(name) for name in JOB_MEASURES}
    )
    return filled_jobs.where(
        f"{ENERGY_COLUMN} >= 0 and {ENERGY_COLUMN} < {MAX_ENERGY_J}D"
    )


def read_usable_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_jobs(read_table(spark, data_dir, JOBS))


def filter_by_allowed_values(
    df: DataFrame, **allowed: str | Sequence[str] | None
) -> DataFrame:
    """Filter rows by the allowed values for each column. None disables the filter for that column."""
    for column, values in allowed.items():
        if values is not None:
            df = df.where(
                F.col(column).isin(
                    [values] if isinstance(values, str) else list(values)
                )
            )
    return df
