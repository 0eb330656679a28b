"""Load records for analysis from the first available source: the store or a database, the lake, then raw files.

Jobs, component readings and runs fall back independently. Every source is conformed to the
dataset's ``record_schema``, so downstream stages do not depend on which one was used.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.ingestion import records
from wattledger.ingestion.catalog import file_type, with_arch
from wattledger.ingestion.lake import Lake
from wattledger.operators.checkpoints import pin_columnar
from wattledger.operators.concurrency import run_concurrently
from wattledger.operators.joins import join_lookup
from wattledger.operators.ordered import with_row_number
from wattledger.operators.ranking import deduplicate
from wattledger.schemas import JOBS, READINGS, RUNS, FactTable
from wattledger.sources.database import Database
from wattledger.sources.raw_zone import FILE_COLUMNS, RawZone
from wattledger.sources.tables import create_empty_df, read_table

DATASETS = {"jobs": JOBS, "components": READINGS, "runs": RUNS}
NO_SOURCE = "none"

_RECORD_COLUMN_RENAMES = {
    "id": "record_id",
    "measurement_src": "measurement",
    "ingested_at": "converted_at",
}
_VALIDATION_COLUMNS = ("is_valid", "validation_flags")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedDataset:
    source: str
    rows: DataFrame


def record_schema(table: FactTable) -> dict[str, str]:
    """Return a dataset's output column names and types. For jobs, these match ``LAKE_JOBS``."""
    return {
        _RECORD_COLUMN_RENAMES.get(name, name): dtype
        for name, dtype in table.types.items()
        if name not in _VALIDATION_COLUMNS
    }


def load_datasets(
    store: str | Database,
    lake_root: str | None,
    raw_source: str | RawZone | None,
    site_config: DataFrame,
    names: Sequence[str] = tuple(DATASETS),
) -> dict[str, LoadedDataset]:
    """Load each dataset from its first available source. ``store`` is a data directory or a database."""
    spark = site_config.sparkSession

    def get_raw_zone(table: FactTable) -> RawZone:
        if isinstance(raw_source, RawZone):
            return raw_source
        return RawZone.from_folder(
            spark, raw_source, wanted=file_type() == table.file_type
        )

    def load_dataset(table: FactTable) -> LoadedDataset:
        read_stored = (
            store.read_valid
            if isinstance(store, Database)
            else partial(read_table, spark, store)
        )
        sources = {"store": lambda: load_from_store(read_stored(table), table)}
        if lake_root:
            sources["lake"] = lambda: load_from_lake(Lake(spark, lake_root), table)
        if raw_source:
            sources["csv"] = lambda: load_from_raw_files(
                get_raw_zone(table), site_config, table
            )
        return load_first_available(spark, sources, table)

    return dict(
        zip(
            names,
            run_concurrently(
                spark, [partial(load_dataset, DATASETS[name]) for name in names]
            ),
            strict=True,
        )
    )


def load_first_available(
    spark: SparkSession,
    sources: Mapping[str, Callable[[], DataFrame]],
    table: FactTable = JOBS,
) -> LoadedDataset:
    """Load the first readable, non-empty source, or return an empty dataset if there is none."""
    schema = record_schema(table)
    for name, read in sources.items():
        try:
            df = read().select(*schema)
            if not df.isEmpty():
                return LoadedDataset(name, df)
            _log.warning("Source %r has no rows for %s", name, table.name)
        except (PySparkException, Py4JJavaError, OSError) as error:
            _log.warning(
                "Source %r of %s cannot be read: %s",
                name,
                table.name,
                str(error).partition("\n")[0],
            )
    return LoadedDataset(
        NO_SOURCE,
        create_empty_df(
            spark, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
        ),
    )


def load_from_store(stored_df: DataFrame, table: FactTable = JOBS) -> DataFrame:
    """Return the valid rows of a fact table read from Parquet or a database."""
    return (
        stored_df.where("is_valid")
        .withColumnsRenamed(_RECORD_COLUMN_RENAMES)
        .select(*record_schema(table))
    )


def load_from_lake(lake: Lake, table: FactTable = JOBS) -> DataFrame:
    if not lake.holds(table):
        raise FileNotFoundError(
            f"The lake at {lake.root} has no {table.file_type} files"
        )
    return _with_record_ids(lake.read(table), lake.current_files(), table)


def load_from_raw_files(
    zone: RawZone, site_config: DataFrame, table: FactTable = JOBS
) -> DataFrame:
    """Load records from the latest version of each file, normalized as in ingestion but not validated."""
    column_renames = {"path": "source_file", "collected_at": "converted_at"}
    file_versions_df = zone.files.select(*FILE_COLUMNS).where(
        file_type() == table.file_type
    )
    latest_files_df = deduplicate(
        file_versions_df, ["path"], ["collected_at", "file_id"], "last"
    )
    normalized_df = records.normalize(
        records.parse(zone.only(latest_files_df), [table])
    )
    records_df = with_arch(normalized_df, site_config).withColumnsRenamed(
        column_renames
    )
    # Analysis scans its source several times, so materialize the result to parse the CSV text only once.
    return pin_columnar(
        _with_record_ids(
            records_df, latest_files_df.withColumnsRenamed(column_renames), table
        )
    )


def _with_record_ids(
    records_df: DataFrame, files_df: DataFrame, table: FactTable
) -> DataFrame:
    """Assign record IDs in load order, with the file number in the upper 32 bits and the line number in the lower 32."""
    load_order = ["converted_at", "source_file"]
    numbered_files_df = with_row_number(
        files_df.select(*load_order), [], load_order, "file_no"
    ).drop("converted_at")
    joined_df = join_lookup(records_df, numbered_files_df, ["source_file"])
    return joined_df.withColumn(
        "record_id", F.expr("shiftleft(file_no, 32) + line_no")
    ).select(*record_schema(table))
