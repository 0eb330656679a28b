"""Feature queries over the usable jobs in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.features import serving, steps
from wattledger.functions.dates import timestamp_literal
from wattledger.operators.checkpoints import materialize, scratch_folder
from wattledger.schemas import FEATURE_REQUESTS
from wattledger.settings import AS_OF
from wattledger.sources.tables import read_table, read_usable_jobs
from wattledger.sources.versions import VersionedFolder

_FIRST_BUILD = datetime(2026, 5, 1, tzinfo=UTC)


def energy_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's power, energy transforms, component ratios and flags."""
    return _compute_features(spark, data_dir, steps.RATIO_STEPS)


def rolling_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means, rolling standard deviations and lags over each job's execution history."""
    return _compute_features(spark, data_dir, [steps.history])


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features that compare each job with others sharing its site, name, category or pipeline run."""
    return _compute_features(spark, data_dir, steps.CONTEXT_STEPS)


def label_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each job's architecture, measurement method, category, name and repository as integers."""
    return _compute_features(spark, data_dir, steps.ENCODING_STEPS)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features as of each request's timestamp, excluding later feature rows."""
    features_df = serving.build_feature_rows(read_usable_jobs(spark, data_dir))
    return serving.point_in_time_join(
        read_table(spark, data_dir, FEATURE_REQUESTS), features_df
    )


def materialize_latest_features(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = _FIRST_BUILD,
    now: datetime = AS_OF,
) -> DataFrame:
    """Build the serving table as of ``built_at``, incrementally update it to ``now`` and return it."""
    features_df = materialize(
        serving.build_feature_rows(read_usable_jobs(spark, data_dir))
    )
    serving_table = VersionedFolder(spark, scratch_folder(spark, "serving"))
    serving.update_serving_table(serving_table, features_df, built_at)
    serving.update_serving_table(
        serving_table,
        features_df.where(F.col("feature_date") > timestamp_literal(built_at)),
        now,
    )
    return serving_table.read().select("job_name", *serving.LOOKUP_COLUMNS)


def _compute_features(
    spark: SparkSession, data_dir: str, feature_steps: Sequence[steps.Step]
) -> DataFrame:
    jobs_df = read_usable_jobs(spark, data_dir)
    features_df = steps.with_features(jobs_df, feature_steps)
    return features_df.select("id", *features_df.columns[len(jobs_df.columns) :])
