"""Data lake of typed, unvalidated raw records, stored as Parquet by file type, site, year and month.

Columns that are not in the schema are preserved as strings in the ``extra`` map.

Raw files can change after conversion, and rewriting a site's monthly partition for each change would
cause heavy write amplification. Conversions are therefore append-only: they write the file's rows,
tagged with a new conversion id, and then a manifest entry. ``Lake.read`` returns only the rows of each
path's latest entry, which excludes both superseded rows and uncommitted rows from interrupted runs.
The ids take eight bytes per file, so they can be broadcast even for millions of files and reads do
not shuffle records. ``Lake.compact`` publishes a new version without the excluded rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.dates import utc_day
from wattledger.ingestion import records
from wattledger.ingestion.catalog import UNKNOWN, file_type, with_arch
from wattledger.operators.checkpoints import measure, materialize
from wattledger.operators.concurrency import run_concurrently
from wattledger.operators.joins import join_lookup, null_safe_join
from wattledger.operators.ranking import deduplicate
from wattledger.schemas import FACT_TABLES, FactTable
from wattledger.sources import filesystem
from wattledger.sources.raw_zone import RawZone
from wattledger.sources.tables import create_empty_df
from wattledger.sources.versions import VersionedFolder

PARTITIONS = ("site", "year", "month")

_MANIFEST_SCHEMA = (
    "source_file string, checksum string, converted_at timestamp, conversion_id bigint"
)
_SEEN_SCHEMA = "stamp bigint, checksum string"
_STORE_ONLY = ("id", "ingested_at", "is_valid", "validation_flags")
_LAKE_ONLY = {
    "measurement": "string",
    "extra": "map<string,string>",
    "file_type": "string",
    "line_no": "bigint",
    "converted_at": "timestamp",
    "conversion_id": "bigint",
    "year": "int",
    "month": "int",
}
_AS_CONVERTED = {"path": "source_file", "collected_at": "converted_at"}
_CONTENT = ["source_file", "checksum"]
_COPY_ORDER = ("converted_at", "file_id")
_LENGTH_TO_SECONDS = len("yyyy-MM-dd HH:mm:ss")


def convert_folder(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    site_config: DataFrame,
    collected_at: datetime | None = None,
) -> Lake:
    """Convert the new or changed CSV files under ``raw_root`` into the lake at ``lake_root``."""
    lake = Lake(spark, lake_root)
    zone = lake.read_changed_files(raw_root, collected_at)
    lake.convert(zone, site_config)
    lake.remember(zone)
    return lake


@dataclass(frozen=True)
class Lake:
    """A data lake directory. Supports only one writer at a time."""

    spark: SparkSession
    root: str

    def convert(self, zone: RawZone, site_config: DataFrame) -> None:
        """Load the latest non-empty version of each path in ``zone``, unless the stored one is identical or newer."""
        non_empty_files = _filter_files_with_records(
            zone.files.withColumnsRenamed(_AS_CONVERTED), zone
        )
        latest = deduplicate(non_empty_files, ["source_file"], _COPY_ORDER, "last")
        stored = self.current_files().selectExpr(
            "source_file", "checksum as held_checksum", "converted_at as held_at"
        )
        is_up_to_date = F.expr("checksum = held_checksum or converted_at < held_at")
        self._load(
            zone,
            null_safe_join(latest, stored, ["source_file"], "anti", is_up_to_date),
            site_config,
        )

    def refresh(self, zone: RawZone, site_config: DataFrame) -> None:
        """Convert the file versions whose (path, checksum) pair is not yet in the manifest.

        ``zone`` may span several collection cycles; the result is the same as processing them sequentially.
        """
        earliest = deduplicate(
            zone.files.withColumnsRenamed(_AS_CONVERTED), _CONTENT, _COPY_ORDER
        )
        new_files = measure(earliest.join(self.manifest(), _CONTENT, "anti"))
        self._load(
            zone,
            _filter_files_with_records(new_files.table, zone.only(new_files)),
            site_config,
        )

    def read_changed_files(
        self, raw_root: str, collected_at: datetime | None = None
    ) -> RawZone:
        return RawZone.from_folder(
            self.spark,
            raw_root,
            collected_at,
            file_type() != UNKNOWN,
            self.seen_files(),
        )

    def seen_files(self) -> DataFrame:
        """Return the stamps and checksums of already processed files, which later runs can skip."""
        return self._scan(f"{self.root}/seen", _SEEN_SCHEMA)

    def remember(self, zone: RawZone) -> None:
        """Add the zone's readable files to ``seen_files``. Call this after ``convert`` or ``refresh``."""
        new_files = measure(
            zone.files.select("stamp", "checksum")
            .dropna()
            .join(self.seen_files(), "stamp", "anti")
        )
        if new_files.rows:
            new_files.table.hint("rebalance").write.parquet(
                f"{self.root}/seen", mode="append"
            )

    def holds(self, table: FactTable) -> bool:
        return filesystem.exists(self.spark, self._folder(table))

    def manifest(self) -> DataFrame:
        """Return the manifest, with one row per file conversion."""
        return self._scan(f"{self.root}/manifest", _MANIFEST_SCHEMA)

    def current_files(self) -> DataFrame:
        """Return each path's conversion count and the timestamp, checksum and id of its latest conversion."""
        return (
            self.manifest()
            .groupBy("source_file")
            .agg(
                F.expr("count(*) as conversions"),
                F.expr("max(struct(converted_at, checksum, conversion_id)) as last"),
            )
            .select("source_file", "conversions", "last.*")
        )

    def read(self, table: FactTable) -> DataFrame:
        """Read the current records of ``table``'s file type. Filters on ``PARTITIONS`` enable partition pruning."""
        return self._current(self._stored(table))

    def energy_records(self) -> DataFrame:
        """Return the current records of all file types, with the energy column aliased to ``energy_j``."""
        common_cols = (
            "file_type",
            *PARTITIONS,
            "source_file",
            "conversion_id",
            "measurement_src",
        )
        dfs = [
            self._stored(table).selectExpr(*common_cols, f"{table.energy} as energy_j")
            for table in FACT_TABLES
        ]
        return self._current(reduce(DataFrame.unionByName, dfs))

    def partition_summary(self) -> DataFrame:
        """Aggregate file counts, row counts and total energy by file type, site, year and month."""
        return (
            self.energy_records()
            .groupBy("file_type", *PARTITIONS)
            .agg(
                F.expr("count(distinct source_file) as files"),
                F.expr("count(*) as row_count"),
                F.expr("count_if(measurement_src = 'ebpf') as ebpf_rows"),
                F.expr("count_if(energy_j is null) as null_energy_rows"),
                F.expr("sum(energy_j) as energy_j"),
            )
        )

    def file_summary(self) -> DataFrame:
        """Return the conversion count, row count, distinct month count and total energy for each path."""
        file_stats = (
            self.energy_records()
            .groupBy("source_file")
            .agg(
                F.expr("count(*) as row_count"),
                F.expr("count(distinct year, month) as months"),
                F.expr("sum(energy_j) as energy_j"),
            )
        )
        return (
            self.current_files().drop("conversion_id").join(file_stats, "source_file")
        )

    def extra_columns(self) -> DataFrame:
        """Profile the columns outside the schema by file type and site: completeness, cardinality and date range."""
        columns = ("file_type", "site", "source_file", "conversion_id", "date", "extra")
        df = self._current(
            reduce(
                DataFrame.union,
                [self._stored(table).select(*columns) for table in FACT_TABLES],
            )
        )
        return (
            df.select("*", F.explode("extra").alias("column_name", "cell"))
            .groupBy("file_type", "site", "column_name")
            .agg(
                F.expr("count(distinct source_file) as files"),
                F.expr("count(*) as row_count"),
                F.expr("count_if(cell != '') as filled_rows"),
                F.expr("count(distinct nullif(cell, '')) as distinct_values"),
                F.expr("min(if(cell != '', date, null)) as first_date"),
                F.expr("max(if(cell != '', date, null)) as last_date"),
            )
        )

    def compact(self, table: FactTable) -> None:
        """Rewrite one file type, dropping superseded and uncommitted rows and merging small files."""
        current_df = self.read(table)
        with self._compactions(table).publishing() as folder:
            _append_partitioned(current_df, folder)

    def _load(self, zone: RawZone, copies: DataFrame, site_config: DataFrame) -> None:
        """Write the rows of each path's latest version, then record every version in ``copies`` in the manifest."""
        entries = measure(copies)
        if entries.rows == 0:
            return
        conversion_id = F.xxhash64(F.lit(uuid.uuid4().hex), "source_file").alias(
            "conversion_id"
        )
        latest = deduplicate(entries.table, ["source_file"], _COPY_ORDER, "last")
        records_df = materialize(
            _parse_typed_records(zone.only(latest), site_config).select(
                "*", conversion_id
            )
        )

        def write_table(table: FactTable) -> None:
            table_df = records_df.where(F.col("file_type") == table.file_type).select(
                *_lake_schema(table)
            )
            _append_partitioned(table_df, self._folder(table))

        run_concurrently(
            self.spark, [partial(write_table, table) for table in FACT_TABLES]
        )
        # Write a path's entries to one file, so an interrupted run cannot leave a current entry that has no rows.
        manifest = entries.table.select(
            "source_file", "checksum", "converted_at", conversion_id
        )
        manifest.repartition("source_file").write.parquet(
            f"{self.root}/manifest", mode="append"
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        return join_lookup(
            rows,
            self.current_files().select("conversion_id"),
            ["conversion_id"],
            "semi",
        )

    def _stored(self, table: FactTable) -> DataFrame:
        return self._scan(
            self._folder(table),
            ", ".join(f"{name} {dtype}" for name, dtype in _lake_schema(table).items()),
        )

    def _scan(self, folder: str, schema: str) -> DataFrame:
        if filesystem.exists(self.spark, folder):
            return self.spark.read.schema(schema).parquet(folder)
        return create_empty_df(self.spark, schema)

    def _compactions(self, table: FactTable) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{table.file_type}.compacted")

    def _folder(self, table: FactTable) -> str:
        compacted = self._compactions(table).current()
        return compacted.path if compacted else f"{self.root}/{table.file_type}"


def _lake_schema(table: FactTable) -> dict[str, str]:
    return {
        **{
            name: dtype
            for name, dtype in table.types.items()
            if name not in _STORE_ONLY
        },
        **_LAKE_ONLY,
    }


def _filter_files_with_records(copies: DataFrame, zone: RawZone) -> DataFrame:
    non_empty_ids = (
        records.extract_record_lines(zone, balanced=False).select("file_id").distinct()
    )
    return copies.join(non_empty_ids, "file_id", "semi")


def _parse_typed_records(zone: RawZone, site_config: DataFrame) -> DataFrame:
    """Parse and cast records. Timestamps are first truncated to seconds, which also drops any time zone suffix."""
    parsed = records.parse(zone, with_extra=True)
    typed = records.cast_fields(
        parsed.withColumn("date", F.substring("date", 1, _LENGTH_TO_SECONDS))
    )
    with_partition_cols = typed.withColumns(
        {"year": F.year(utc_day()), "month": F.month(utc_day())}
    )
    return with_arch(with_partition_cols.withColumnsRenamed(_AS_CONVERTED), site_config)


def _append_partitioned(rows: DataFrame, folder: str) -> None:
    # Rebalance to write one file per small partition and split large partitions across tasks.
    rebalanced = rows.hint("rebalance", *PARTITIONS)
    rebalanced.write.parquet(
        folder, mode="append", partitionBy=list(PARTITIONS), compression="zstd"
    )
