"""Executor-side functions for listing directories and reading files.

Spark's built-in listing skips names that start with ``_`` or ``.`` and holds all results on the driver,
and its readers cannot compute the MD5 of a file that is too large for one row. Tasks therefore use
Arrow's file systems, which support local disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import hashlib
import io
import re
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_BLOCK = 1_000
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

ENTRIES = pa.schema(
    {
        "location": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified": pa.int64(),
    }
)
CONTENTS = pa.schema(
    {
        "location": pa.string(),
        "checksum": pa.string(),
        "header": pa.string(),
        "header_line_no": pa.int64(),
        "lines_before": pa.int64(),
        "lines": pa.list_(pa.string()),
    }
)

_ENTRIES_PER_BATCH = 10_000
_BLOCKS_PER_BATCH = 64


def open_filesystem(uri: str) -> fs.FileSystem:
    """Return the Arrow file system for a Hadoop URI."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))[0]


def list_entries(
    uri: str, descents: int, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the files in ``folders`` and in up to ``descents`` subdirectories, plus any unvisited subdirectories.

    ``modified`` is in nanoseconds. ``length`` is null for entries that are not regular files.
    """
    filesystem = open_filesystem(uri)

    def iter_entries() -> Iterator[dict]:
        pending_dirs = list(_iter_locations(folders))
        remaining_descents = descents
        while pending_dirs:
            for info in filesystem.get_file_info(
                fs.FileSelector(pending_dirs.pop(), allow_not_found=True)
            ):
                is_folder = info.type == fs.FileType.Directory
                if is_folder and remaining_descents:
                    pending_dirs.append(info.path)
                    remaining_descents -= 1
                else:
                    yield dict(
                        zip(
                            ENTRIES.names,
                            (info.path, is_folder, info.size, info.mtime_ns),
                            strict=True,
                        )
                    )

    return (
        pa.RecordBatch.from_pylist(list(rows), ENTRIES)
        for rows in batched(iter_entries(), _ENTRIES_PER_BATCH)
    )


def read_contents(
    uri: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream each file as blocks of lines in constant memory, followed by its MD5 if the read completes."""
    filesystem = open_filesystem(uri)

    def iter_contents() -> Iterator[dict]:
        for location in _iter_locations(files):
            try:
                with filesystem.open_input_stream(location, compression=None) as stream:
                    yield from (
                        {"location": location, **row}
                        for row in _read_blocks_with_checksum(stream)
                    )
            except OSError:
                continue

    return (
        pa.RecordBatch.from_pylist(list(rows), CONTENTS)
        for rows in batched(iter_contents(), _BLOCKS_PER_BATCH)
    )


def _read_blocks_with_checksum(stream: pa.NativeFile) -> Iterator[dict]:
    digest, header, lines_before = hashlib.md5(usedforsecurity=False), None, 0
    for block in batched(io.BufferedReader(stream, 2**16), LINES_PER_BLOCK):
        digest.update(data := b"".join(block))
        text = data.decode(errors="replace").removeprefix(
            "" if lines_before else BYTE_ORDER_MARK
        )
        lines = f"{text}\n".replace("\r\n", "\n").split("\n")[: len(block)]
        header_candidates = (
            {"header": line, "header_line_no": line_no}
            for line_no, line in enumerate(lines, lines_before + 1)
            if line
        )
        if header := header or next(header_candidates, None):
            yield {**header, "lines_before": lines_before, "lines": lines}
        lines_before += len(block)
    yield {"checksum": digest.hexdigest()}


def _iter_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (location for batch in batches for location in batch["location"].to_pylist())
