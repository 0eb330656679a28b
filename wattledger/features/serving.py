"""Serve features by job name through point-in-time joins and a table of the latest values."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.features import steps
from wattledger.functions.dates import timestamp_literal
from wattledger.operators.checkpoints import measure
from wattledger.operators.ordered import forward_fill
from wattledger.operators.ranking import deduplicate
from wattledger.sources.versions import VersionedFolder

# The served features and the time to live (TTL) of a feature row.
SERVED_FEATURES = (
    "energy_per_second",
    "log_energy",
    "cpu_ram_ratio",
    "total_energy_lag1",
    "total_energy_j_roll7_mean",
    "energy_efficiency_score",
    "arch_code",
    "msrc_code",
    "category_code",
)
TIME_TO_LIVE = timedelta(days=90)

LOOKUP_COLUMNS = ("job_id", "feature_date", *SERVED_FEATURES)

_SERVED_STEPS = (
    steps.energy_ratios,
    steps.history,
    steps.efficiency_score,
    steps.fixed_codes,
    steps.category_code,
)
_RECENCY_ORDER = ("feature_date", "site", "pipeline_id", "job_id")


def build_feature_rows(jobs_df: DataFrame) -> DataFrame:
    """Return one row of served features per job execution."""
    return steps.with_features(jobs_df, _SERVED_STEPS).selectExpr(
        "job_name",
        "id as job_id",
        "date as feature_date",
        "site",
        "pipeline_id",
        *SERVED_FEATURES,
    )


def point_in_time_join(
    requests_df: DataFrame,
    features_df: DataFrame,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> DataFrame:
    """Join each request to its job's latest feature row at or before ``requested_at``, unless that row has expired.

    Requests and feature rows are unioned into one timeline and the features are forward-filled.
    This scales linearly, whereas a range join would pair each request with the job's entire history.
    """
    request_events_df = requests_df.distinct().selectExpr(
        "job_name", "requested_at as at", "true as is_request", "request_id as id"
    )
    feature_events_df = features_df.where("job_name is not null").selectExpr(
        "job_name",
        "feature_date as at",
        "false as is_request",
        "site",
        "pipeline_id",
        "job_id as id",
        f"struct({', '.join(LOOKUP_COLUMNS)}) as answer",
    )
    timeline_df = measure(
        feature_events_df.unionByName(request_events_df, allowMissingColumns=True)
    )
    filled_df = forward_fill(
        timeline_df,
        ["job_name"],
        ["at", "is_request", "site", "pipeline_id", "id"],
        "answer",
    )
    age_micros = F.unix_micros("at") - F.unix_micros("answer.feature_date")
    return (
        filled_df.where("is_request")
        .withColumn(
            "answer",
            F.when(
                age_micros <= time_to_live // timedelta(microseconds=1), F.col("answer")
            ),
        )
        .selectExpr("id as request_id", "job_name", "at as requested_at", "answer.*")
    )


def update_serving_table(
    serving_table: VersionedFolder,
    new_features_df: DataFrame,
    as_of: datetime,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> None:
    """Upsert the latest features per job name, up to ``as_of``, into the serving table.

    ``new_features_df`` only needs the rows that arrived since the last update or are dated after it.
    A resubmitted row replaces its stored version. Rows older than ``time_to_live`` are dropped.
    """
    candidates_df = new_features_df.withColumn("_is_new", F.lit(True))
    if serving_table.current():
        candidates_df = candidates_df.unionByName(
            serving_table.read().withColumn("_is_new", F.lit(False))
        )
    valid_df = candidates_df.where(
        F.col("feature_date").between(
            timestamp_literal(as_of - time_to_live), timestamp_literal(as_of)
        )
    )
    serving_table.replace(
        deduplicate(valid_df, ["job_name"], [*_RECENCY_ORDER, "_is_new"], "last").drop(
            "_is_new"
        )
    )
