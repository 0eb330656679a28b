"""Versioned outputs that are replaced atomically, so readers never see missing or partial data.

Each write goes to a new ``version=N`` folder and is published by creating a marker file. Readers
use the latest published version. Nothing is overwritten or deleted; ``superseded`` lists the versions
that a retention job can remove. Only one writer per folder is supported at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from wattledger.operators.concurrency import run_concurrently
from wattledger.sources import filesystem
from wattledger.sources.buckets import (
    link_unchanged_buckets,
    list_data_dirs,
    write_buckets,
)

_VERSION_PREFIX = "version="
_PUBLISHED_MARKER_PREFIX = "_PUBLISHED-"


@dataclass(frozen=True)
class Version:
    path: str
    label: str


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    root: str

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        for version_number in range(self._last_number(), 0, -1):
            for marker in filesystem.list_child_names(
                self.spark, self._folder(version_number), f"{_PUBLISHED_MARKER_PREFIX}*"
            ):
                return Version(
                    self._folder(version_number),
                    marker.removeprefix(_PUBLISHED_MARKER_PREFIX),
                )
        return None

    def path(self, part: str = "") -> str:
        """Return the path of the current version, or of its ``part`` subfolder."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return f"{current.path}/{part}" if part else current.path

    def read(self, part: str = "", buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``buckets`` if the table is bucketed."""
        path = self.path(part)
        if data_dirs := list_data_dirs(self.spark, path, buckets):
            return self.spark.read.parquet(*data_dirs)
        return self.spark.read.parquet(list_data_dirs(self.spark, path)[0]).limit(0)

    @contextmanager
    def publishing(self, label: str = "ok") -> Iterator[str]:
        """Yield the path of a new version and publish it if the block exits without an error."""
        folder = self._folder(self._last_number() + 1)
        yield folder
        filesystem.write_text(self.spark, f"{folder}/{_PUBLISHED_MARKER_PREFIX}{label}")

    def replace(self, table: DataFrame, label: str = "ok") -> None:
        with self.publishing(label) as folder:
            write_parquet(table, folder)

    def replace_parts(self, parts: Mapping[str, DataFrame]) -> None:
        """Publish several tables atomically, each in a subfolder named after its key."""
        with self.publishing() as folder:
            run_concurrently(
                self.spark,
                [
                    partial(write_parquet, df, f"{folder}/{name}")
                    for name, df in parts.items()
                ],
            )

    def update(
        self,
        changes: DataFrame,
        bucket_expr: Column,
        merge: Callable[[DataFrame | None], DataFrame],
        label: str = "ok",
    ) -> None:
        """Publish a new version, rewriting only the buckets affected by ``changes``.

        ``merge`` receives their existing rows, or None on the first write, and returns the replacement rows.
        """
        affected_buckets = [
            row[0] for row in changes.select(bucket_expr).distinct().collect()
        ]
        current = self.current()
        merged = merge(self.read(buckets=affected_buckets) if current else None)
        with self.publishing(label) as folder:
            if current:
                link_unchanged_buckets(
                    self.spark, current.path, folder, affected_buckets
                )
            write_buckets(merged, bucket_expr, folder)

    def superseded(self) -> list[str]:
        """List older version folders that the current version does not reference, so no new reader will open them."""
        current = self.current()
        if current is None:
            return []
        part_paths = [
            current.path,
            *[
                f"{current.path}/{name}"
                for name in filesystem.list_child_names(self.spark, current.path)
            ],
        ]
        referenced_names = {
            name
            for part_path in part_paths
            for path in list_data_dirs(self.spark, part_path)
            for name in path.split("/")
        }
        version_names = filesystem.list_child_names(
            self.spark, self.root, f"{_VERSION_PREFIX}*"
        )
        return [
            path
            for name in version_names
            if name not in referenced_names
            and (path := f"{self.root}/{name}") < current.path
        ]

    def _folder(self, version_number: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version_number:08d}"

    def _last_number(self) -> int:
        name = filesystem.get_last_child_name(
            self.spark, self.root, f"{_VERSION_PREFIX}*"
        )
        return int(name.removeprefix(_VERSION_PREFIX)) if name else 0


def write_parquet(table: DataFrame, folder: str) -> None:
    """Write ZSTD-compressed Parquet to ``folder``, which must not already exist."""
    table.write.parquet(folder, compression="zstd")
