"""Build the curated feature table from unvalidated job records."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.cleaning.jobs import PROVENANCE_COLUMNS, clean_jobs
from wattledger.features.steps import all_steps, with_features
from wattledger.functions.dates import utc_day
from wattledger.operators.checkpoints import pin_columnar
from wattledger.sources.versions import VersionedFolder, write_parquet

# Round before ranking so that interpolated energies differing only by floating-point error rank as ties.
_RANKING_DECIMALS = 9


def build_job_features(clean: DataFrame) -> DataFrame:
    """Add all features to the cleaned jobs. Each feature step scans ``clean``, so materialize it first."""
    features = with_features(
        clean.withColumnRenamed("record_id", "id"), all_steps(_RANKING_DECIMALS)
    )
    return features.withColumnRenamed("id", "record_id")


def build_curated_table(features: DataFrame) -> DataFrame:
    """Build the table for analysts, replacing the calendar labels with numeric year and month columns."""
    return features.drop("month", "week").withColumns(
        {"year": F.year(utc_day()), "month_num": F.month(utc_day())}
    )


def build_feature_store_table(features: DataFrame) -> DataFrame:
    """Build the feature store table by dropping the calendar labels and provenance columns."""
    return features.drop("month", "week", *PROVENANCE_COLUMNS)


def curate(records: DataFrame, output: str) -> VersionedFolder:
    """Clean the records and derive their features.

    The full result is written under ``<output>/snapshots``, one folder per run. The ``curated`` and
    ``feature_store`` parts of ``output`` are derived from that snapshot and replace those of the previous run.
    """
    spark = records.sparkSession
    features = build_job_features(pin_columnar(clean_jobs(records)))
    snapshot_folder = f"{output}/snapshots/run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    write_parquet(features, snapshot_folder)

    snapshot = spark.read.schema(features.schema).parquet(snapshot_folder)
    output_folder = VersionedFolder(spark, output)
    output_folder.replace_parts(
        {
            "curated": build_curated_table(snapshot),
            "feature_store": build_feature_store_table(snapshot),
        }
    )
    return output_folder
