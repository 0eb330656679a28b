"""Ingestion jobs that read the tables in a data directory. All writes go to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.ingestion import catalog, maintenance, records
from wattledger.ingestion.lake import Lake
from wattledger.operators.checkpoints import scratch_folder
from wattledger.schemas import (
    FACT_TABLES,
    INGESTION_LOG,
    LINEAGE,
    RAW_FILES,
    SITE_CONFIG,
)
from wattledger.settings import AS_OF
from wattledger.sources.raw_zone import RawZone
from wattledger.sources.tables import read_table

_RECORD_KEY = ("file_id", "line_no")
_LINEAGE_FILE_COLUMNS = ("recorded_at", "source_file", "site", "file_type")
_LINEAGE_COUNT_COLUMNS = ("rows_parsed", "rows_inserted", "rows_invalid")


def catalog_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw zone's CSV files with their type, site, architecture, job, component and checksum."""
    return catalog.catalog(
        _read_raw_zone(spark, data_dir), read_table(spark, data_dir, SITE_CONFIG)
    )


def parse_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw records into string columns using each file's header."""
    return records.parse(_read_raw_zone(spark, data_dir)).select(
        *_RECORD_KEY, *records.CELLS
    )


def normalize_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with typed date and numeric columns and normalized labels."""
    label_cols = (
        "pipeline_id",
        "repo_name",
        "project_name",
        "category",
        "measurement_src",
    )
    measure_cols = [name for name in records.NUMBER_CELLS if name != "samples"]
    normalized = records.normalize(records.parse(_read_raw_zone(spark, data_dir)))
    return normalized.select(
        *_RECORD_KEY, "date", *label_cols, *measure_cols, "samples"
    )


def validate_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and flags of each raw record."""
    validated = records.validate(
        records.normalize(records.parse(_read_raw_zone(spark, data_dir)))
    )
    return validated.select(*_RECORD_KEY, "is_valid", "validation_flags")


def refresh_lake_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new lake with past cycles, refresh it with the latest cycle, and return a per-file summary."""
    zone = _read_raw_zone(spark, data_dir)
    site_config = read_table(spark, data_dir, SITE_CONFIG)
    cycle_ts = F.unix_micros("collected_at")
    is_latest = cycle_ts == zone.files.agg(F.max(cycle_ts)).first()[0]
    lake = Lake(spark, scratch_folder(spark, "lake"))
    lake.refresh(zone.where(~is_latest), site_config)
    lake.refresh(zone.where(is_latest), site_config)
    return lake.file_summary()


def keep_extra_lake_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw zone into a new lake and profile the preserved columns that are not in the schema."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    lake.convert(
        _read_raw_zone(spark, data_dir), read_table(spark, data_dir, SITE_CONFIG)
    )
    return lake.extra_columns()


def _read_raw_zone(spark: SparkSession, data_dir: str) -> RawZone:
    return RawZone.from_table(read_table(spark, data_dir, RAW_FILES))
