"""Streaming jobs that ingest raw files into the store or the lake, and score feature rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattledger.ingestion.lake import Lake
from wattledger.ingestion.service import ingest
from wattledger.models.evaluation import recommend
from wattledger.models.forest import EnergyModel
from wattledger.models.matrix import FEATURES
from wattledger.schemas import ENERGY_COLUMN
from wattledger.sources.raw_zone import RawZone
from wattledger.sources.store import Store
from wattledger.streaming.runtime import start


def ingest_files(
    raw_files: DataFrame,
    store: Store,
    site_config: DataFrame,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest raw file snapshots as complete cycles arrive, and log each micro-batch.

    Rows are deduplicated against the store, so the stream is stateless, keys never expire and replays are safe.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest(RawZone.from_table(batch_df), store, site_config, as_one_cycle=True)

    return start(
        raw_files.writeStream.foreachBatch(ingest_batch), checkpoint_dir, every
    )


def refresh_lake(
    raw_files: DataFrame,
    lake: Lake,
    site_config: DataFrame,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Convert new and changed files as cycles arrive. The lake's manifest makes batch replays idempotent."""

    def convert_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.refresh(RawZone.from_table(batch_df), site_config)

    return start(
        raw_files.writeStream.foreachBatch(convert_batch), checkpoint_dir, every
    )


def build_feature_row_schema(features: Sequence[str] = FEATURES) -> str:
    """Build the DDL input schema for ``score_jobs``. The energy column is only passed through and may be null."""
    return ", ".join(
        ["id bigint", *[f"{name} double" for name in (ENERGY_COLUMN, *features)]]
    )


def score_jobs(
    feature_rows: DataFrame,
    model: EnergyModel,
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each row's prediction and recommendation to ``output_dir`` as Parquet, with exactly-once semantics."""
    recommendations = recommend(
        model.predict(feature_rows).drop(*model.scaling.features)
    )
    return start(
        recommendations.writeStream.format("parquet").option("path", output_dir),
        checkpoint_dir,
        every,
    )
