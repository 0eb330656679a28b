"""The raw zone: snapshots of every site's CSV files, taken in each collection cycle.

It can be read from a directory tree or from a table with one row per file snapshot. In both cases the
text is split into blocks of lines, so that a large file can be parsed in parallel. A byte-order
mark is included in the checksum but stripped from the first line.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.functions.dates import timestamp_literal
from wattledger.operators.checkpoints import MeasuredCheckpoint, measure, materialize
from wattledger.operators.joins import join_lookup, prepare_lookup_join
from wattledger.settings import get_shuffle_partitions
from wattledger.sources import file_tasks, filesystem
from wattledger.sources.file_tasks import BYTE_ORDER_MARK, LINES_PER_BLOCK
from wattledger.sources.tables import create_literal_df

FILE_COLUMNS = ("file_id", "path", "collected_at")

CYCLE_PREFIX = "cycle="
_CYCLE_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"
_IN_CYCLE_FOLDER = rf"(?s)^{CYCLE_PREFIX}(\d{{8}}T\d{{6}}(?:\.\d{{1,6}})?Z)(?:/|\z)(.*)"

# Maximum number of subdirectories a task traverses before deferring the rest to later tasks.
_FOLDERS_PER_TASK = 2_000
# Modification times have coarse resolution, so a file modified this recently may change without a new mtime.
_SETTLING_NANOSECONDS = 2 * 10**9


@dataclass(frozen=True)
class RawZone:
    """Raw file metadata and contents. Both DataFrames start with ``FILE_COLUMNS``.

    ``files`` has one row per file snapshot. It adds ``checksum`` (the MD5, or null if the file is unreadable)
    and ``stamp`` (a hash of the file's location, size and modification time, or null if these are unreliable).
    ``blocks`` adds ``header`` and ``header_line_no`` (the file's first non-empty line and its number),
    ``lines``, and ``lines_before`` (the block's line offset within the file).
    """

    files: DataFrame
    blocks: DataFrame

    @staticmethod
    def from_table(raw_files: DataFrame) -> RawZone:
        """Build a raw zone from a table with ``FILE_COLUMNS`` and ``content`` (the full file text or null)."""
        files = raw_files.selectExpr(
            *FILE_COLUMNS, "md5(content) as checksum", "bigint(null) as stamp"
        )
        text = F.expr(
            f"if(startswith(content, '{BYTE_ORDER_MARK}'), substr(content, 2), content)"
        )
        normalized_text = F.replace(
            F.concat(text, F.lit("\n")), F.lit("\r\n"), F.lit("\n")
        )
        blocks = (
            raw_files.where("content is not null")
            .select(*FILE_COLUMNS, F.split(normalized_text, "\n").alias("all_lines"))
            .withColumn("header", F.expr("get(array_remove(all_lines, ''), 0)"))
            .selectExpr(
                *FILE_COLUMNS,
                "header",
                "array_position(all_lines, header) as header_line_no",
                f"""transform(
                    sequence(0, size(all_lines) - 1, {LINES_PER_BLOCK}),
                    at -> struct(bigint(at) as lines_before, slice(all_lines, at + 1, {LINES_PER_BLOCK}) as lines)
                ) as blocks""",
            )
            .selectExpr(
                *FILE_COLUMNS, "header", "header_line_no", "inline_outer(blocks)"
            )
        )
        return RawZone(files, blocks)

    @staticmethod
    def from_folder(
        spark: SparkSession,
        root: str,
        collected_at: datetime | None = None,
        wanted: Column | None = None,
        seen: DataFrame | None = None,
        done_cycles: DataFrame | None = None,
    ) -> RawZone:
        """Build a raw zone by recursively listing all files under ``root``. Only CSV files are read.

        A collector may write each cycle to a directory such as ``<root>/cycle=20260629T000500Z``. Its
        files take their collection time from that name and use paths relative to it. Other files keep
        their full path and use ``collected_at``, which defaults to the current time.

        ``wanted`` is a predicate on ``FILE_COLUMNS``. Files whose stamp is in ``seen`` (stamp, checksum)
        are not read and have no blocks. Directories for ``done_cycles`` (collected_at) are pruned from
        the listing. A file is unreadable only if the read fails; invalid UTF-8 bytes are replaced.
        """
        uri, base = filesystem.resolve_arrow_path(spark, root)
        file_columns = _build_file_columns(base, collected_at or datetime.now(UTC))
        has_reliable_mtime = F.col("modified") < time.time_ns() - _SETTLING_NANOSECONDS
        stamp = F.when(
            has_reliable_mtime, F.xxhash64("location", "length", "modified")
        ).alias("stamp")
        listing = _list_files_recursively(spark, uri, base, done_cycles).select(
            "location", "length", stamp, *file_columns
        )
        if wanted is not None:
            listing = listing.where(wanted)
        if seen is None:
            listing = listing.withColumn("known", F.lit(None).cast("string"))
        else:
            listing = materialize(
                listing.join(
                    seen.groupBy("stamp").agg(F.max("checksum").alias("known")),
                    "stamp",
                    "left",
                )
            )

        # Collectors may still be writing, so read each file exactly once to give later steps a consistent snapshot.
        files_to_read = listing.where(
            "known is null and length is not null and endswith(path, '.csv')"
        ).select("location")
        raw_contents = files_to_read.repartition(
            get_shuffle_partitions(spark), "location"
        ).mapInArrow(
            partial(file_tasks.read_contents, uri),
            from_arrow_schema(file_tasks.CONTENTS),
        )
        contents = materialize(raw_contents.select(*file_columns, "*").drop("location"))
        fully_read_files = measure(
            contents.where("checksum is not null").select("file_id", "checksum")
        )
        files = listing.join(fully_read_files.table, "file_id", "left")
        blocks = contents.where("lines is not null").drop("checksum")
        return RawZone(
            files.selectExpr(
                *FILE_COLUMNS, "coalesce(known, checksum) as checksum", "stamp"
            ),
            join_lookup(
                blocks, fully_read_files.select("file_id"), ["file_id"], "semi"
            ),
        )

    def where(self, condition: Column) -> RawZone:
        """Filter file snapshots by a condition on ``FILE_COLUMNS``."""
        return RawZone(self.files.where(condition), self.blocks.where(condition))

    def only(self, copies: DataFrame | MeasuredCheckpoint) -> RawZone:
        """Keep only the file snapshots whose ``file_id`` appears in ``copies``."""
        semi_join = prepare_lookup_join(
            self.blocks, copies.select("file_id"), ["file_id"], "semi"
        )
        return RawZone(semi_join(self.files), semi_join(self.blocks))


def _list_files_recursively(
    spark: SparkSession, uri: str, base: str, done_cycles: DataFrame | None
) -> DataFrame:
    """List files on executors, redistributing unvisited directories each round. No paths are collected to the driver."""
    schema = from_arrow_schema(file_tasks.ENTRIES)
    root = create_literal_df(spark, [(base,)], "location string")
    entries = materialize(
        root.mapInArrow(partial(file_tasks.list_entries, uri, 0), schema)
    )
    pending_dirs = entries.where("is_folder")
    if (
        done_cycles is not None
        and not pending_dirs.where(_parse_cycle_time(base).isNotNull()).isEmpty()
    ):
        pending_dirs = pending_dirs.withColumn(
            "collected_at", _parse_cycle_time(base)
        ).join(done_cycles, "collected_at", "anti")
    while True:
        repartitioned = pending_dirs.select("location").repartition(
            get_shuffle_partitions(spark), "location"
        )
        child_entries = repartitioned.mapInArrow(
            partial(file_tasks.list_entries, uri, _FOLDERS_PER_TASK), schema
        )
        checkpoint = measure(child_entries, folders=F.count_if("is_folder"))
        entries = entries.union(checkpoint.table)
        pending_dirs = checkpoint.table.where("is_folder")
        if not checkpoint.metrics["folders"]:
            return entries.where("not is_folder")


def _build_file_columns(base: str, default_time: datetime) -> list[Column]:
    """Derive the ``FILE_COLUMNS`` expressions from the ``location`` column."""
    cycle_time = _parse_cycle_time(base)
    collected_at = F.coalesce(cycle_time, timestamp_literal(default_time))
    path = F.when(cycle_time.isNull(), F.col("location")).otherwise(
        _extract_cycle_part(base, 2)
    )
    return [
        F.xxhash64(path, collected_at).alias("file_id"),
        path.alias("path"),
        collected_at.alias("collected_at"),
    ]


def _parse_cycle_time(base: str) -> Column:
    return F.try_to_timestamp(_extract_cycle_part(base, 1), F.lit(_CYCLE_TIME_FORMAT))


def _extract_cycle_part(base: str, group: int) -> Column:
    return F.regexp_extract(
        F.substr("location", F.lit(len(base) + 2)), _IN_CYCLE_FOLDER, group
    )
