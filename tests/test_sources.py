"""Tests for versioned outputs, the store, the raw zone and the database. All file contents are synthetic."""

import hashlib
import io
import math
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.support.sql_comparison import assert_same_rows
from tests.support.tables import (
    at,
    collect_column,
    create_df,
    job,
    collect_rows,
    write_files,
)
from wattledger.ingestion import records
from wattledger.schemas import JOBS, RAW_FILES, RUNS
from wattledger.sources import file_tasks, raw_zone
from wattledger.sources.raw_zone import RawZone
from wattledger.sources.tables import read_table, filter_usable_jobs
from wattledger.sources.versions import VersionedFolder


def test_version_is_visible_only_after_commit(spark, tmp_path):
    table = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(spark.range(1))
    with pytest.raises(InterruptedError), table.publishing() as folder:
        spark.range(2).write.parquet(folder)
        raise InterruptedError
    assert (table.read().count(), table.superseded()) == (1, [])

    table.replace(spark.range(3))
    assert table.read().count() == 3
    assert table.superseded() == [
        f"{tmp_path}/version=00000001",
        f"{tmp_path}/version=00000002",
    ]


def test_update_rewrites_only_affected_buckets(spark, tmp_path):
    table = VersionedFolder(spark, f"{tmp_path}/first")

    def append_ids(*ids):
        df = spark.range(10).where(F.col("id").isin(*ids))
        table.update(
            df,
            F.col("id") % 3,
            lambda existing_df: df if existing_df is None else existing_df.union(df),
        )

    for ids in ((0, 1), (4,), (), (7, 2)):
        append_ids(*ids)

    assert table.superseded() == [
        f"{table.root}/version=00000002",
        f"{table.root}/version=00000003",
    ]
    moved_table = VersionedFolder(
        spark, str(Path(table.root).rename(tmp_path / "moved"))
    )
    assert collect_column(moved_table.read(), "id") == [0, 1, 2, 4, 7]
    assert sorted(path.name for path in Path(moved_table.path()).glob("bucket=*")) == [
        "bucket=1",
        "bucket=2",
    ]


def test_filter_usable_jobs(spark):
    energies = [5.0, None, math.nan, math.inf, -1.0, 1e6]
    jobs = [
        *[job(n, energy) for n, energy in enumerate(energies)],
        job(8, is_valid=False),
        job(9, is_valid=None),
    ]
    assert collect_column(
        filter_usable_jobs(create_df(spark, JOBS, jobs)), "total_energy_j", "id"
    ) == [5, 0, 0, 0]


def test_from_folder_lists_all_files_recursively(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_zone, "_FOLDERS_PER_TASK", 1)
    root = tmp_path / "süd rack+1%20"
    contents = {
        ".cache/.a.csv": b"",
        "_work/a/b/c/d:e/_b.csv": b"a\n1",
        "binary.csv": b"\xff\xfe",
        "pipe.csv": None,
    }

    files = collect_rows(
        RawZone.from_folder(spark, write_files(root, contents), at("2026-06-29")).files,
        "path",
    )

    assert [(row["path"], row["checksum"]) for row in files] == [
        (f"{root}/{name}", None if data is None else hashlib.md5(data).hexdigest())
        for name, data in contents.items()
    ]
    assert {row["collected_at"] for row in files} == {at("2026-06-29")}


def test_invalid_utf8_and_bom_do_not_drop_records(spark, tmp_path):
    contents = {
        "history_a.csv": b"\xff,job_name\n1,caf\xe9\n",
        "history_b.csv": b"\xef\xbb\xbfjob_name\nbuild",
    }
    zone = RawZone.from_folder(spark, write_files(tmp_path, contents))
    assert collect_column(records.parse(zone), "job_name") == [
        "build",
        "caf\N{REPLACEMENT CHARACTER}",
    ]


def test_partial_read_failure_omits_checksum_and_continues(monkeypatch):
    class FakeFileSystem:
        def open_input_stream(self, location, compression):
            return (FailingFile if location == "bad" else io.BytesIO)(
                b"line\n" * 50_000
            )

    class FailingFile(io.BytesIO):
        def readinto(self, buffer):
            if self.tell():
                raise OSError("made-up failure")
            return super().readinto(buffer)

    monkeypatch.setattr(file_tasks, "open_filesystem", lambda uri: FakeFileSystem())
    table = pa.Table.from_batches(
        file_tasks.read_contents("", [pa.record_batch({"location": ["bad", "good"]})])
    )
    assert [row["location"] for row in table.to_pylist() if row["checksum"]] == ["good"]


def test_collected_at_is_parsed_from_cycle_folder_name(spark, tmp_path):
    folder_names = (
        "cycle=20260629T001000.5Z",
        "cycle=20260629T000500Z",
        "cycle=soon",
        "cycle=20261399T000000Z",
    )
    root = write_files(tmp_path, {f"{name}/raw/a.csv": "a" for name in folder_names})

    files = collect_rows(
        RawZone.from_folder(spark, root, at("2027-01-01")).files, "collected_at", "path"
    )

    assert [(row["path"], row["collected_at"]) for row in files] == [
        ("raw/a.csv", at("2026-06-29T00:05")),
        ("raw/a.csv", at("2026-06-29T00:10:00.5")),
        *[
            (f"{root}/{name}/raw/a.csv", at("2027-01-01"))
            for name in sorted(folder_names[2:])
        ],
    ]


@pytest.mark.parametrize("end", ["", "\n", "\r"])
def test_multi_block_file_parses_identically_from_folder_and_table(
    spark, tmp_path, end
):
    lines = [f'{n},"job,\r{n}"' if n % 50 else 'broken"' for n in range(2500)]
    content = (
        "\ufeff" + "\n" * 1200 + "\r\n".join(["Pipeline ID,job_name", *lines]) + end
    )
    name = "raw [1]/master_energy_database.csv"
    zones = (
        RawZone.from_folder(spark, write_files(tmp_path, {name: content})),
        RawZone.from_table(
            create_df(
                spark,
                RAW_FILES,
                [{"file_id": 1, "path": f"{tmp_path}/{name}", "content": content}],
            )
        ),
    )

    assert_same_rows(
        *(
            records.parse(zone).drop("file_id", "collected_at").toArrow()
            for zone in zones
        )
    )
    assert {zone.files.first().checksum for zone in zones} == {
        hashlib.md5(content.encode()).hexdigest()
    }
    assert records.parse(zones[0]).where("pipeline_id is not null").count() == 2450
