"""Verify that each streaming job matches its batch equivalent after late data, restarts and a replayed micro-batch."""

from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.sql_comparison import assert_same_rows, run_sql
from tests.support.tables import (
    create_arrow_table,
    generate_edge_case_tables,
    create_df,
    job,
    collect_rows,
)
from wattledger.ingestion import duckdb_sql as ingestion_sql
from wattledger.ingestion.lake import Lake
from wattledger.reporting import views
from wattledger.schemas import (
    ENERGY_COLUMN,
    FACT_TABLES,
    INGESTION_LOG,
    JOBS,
    LINEAGE,
    RAW_FILES,
    RUNS,
    SITE_CONFIG,
)
from wattledger.sources.tables import read_table
from wattledger.sources.versions import VersionedFolder
from wattledger.streaming import feeds, rollups
from wattledger.streaming.runtime import read_parquet_stream


class FailAfterWriteFolder(VersionedFolder):
    """Fails after writing a micro-batch but before it is committed to the checkpoint, forcing a replay."""

    def update(self, *args):
        super().update(*args)
        raise InterruptedError


def deliver(spark, base_dir: Path, table, rows, schema=None):
    """Write the rows to a new Parquet file in the input directory and return a new stream over that directory."""
    input_dir = base_dir / "inbox"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return read_parquet_stream(
        spark, str(input_dir), schema or table.schema, files_per_batch=1
    )


def split_first_and_later_cycles():
    files = generate_edge_case_tables()[RAW_FILES]
    first_cycle = min(file["collected_at"] for file in files)
    return [
        [file for file in files if (file["collected_at"] > first_cycle) == is_later]
        for is_later in (False, True)
    ]


def run_with_batch_replay(spark, start_query, stream, base_dir):
    with pytest.raises(StreamingQueryException):
        start_query(
            stream,
            FailAfterWriteFolder(spark, f"{base_dir}/table"),
            f"{base_dir}/progress",
        ).awaitTermination()
    table = VersionedFolder(spark, f"{base_dir}/table")
    start_query(stream, table, f"{base_dir}/progress").awaitTermination()
    return table.read()


@pytest.mark.parametrize(
    ("source", "keep", "in_batch"),
    [
        (JOBS, rollups.keep_daily_site_energy, views.daily_energy_by_site),
        (INGESTION_LOG, rollups.keep_ingestion_health, views.hourly_ingestion_totals),
    ],
    ids=["daily energy", "ingestion health"],
)
def test_streaming_totals_match_batch_query_after_each_micro_batch(
    spark, tmp_path, source, keep, in_batch
):
    rows = generate_edge_case_tables()[source]
    for start, end in ((0, 60), (60, len(rows))):
        result_df = run_with_batch_replay(
            spark, keep, deliver(spark, tmp_path, source, rows[start:end]), tmp_path
        )
        assert_same_rows(
            result_df.toArrow(),
            in_batch(create_df(spark, source, rows[:end])).toArrow(),
        )


def test_state_partitions_are_configurable_without_modifying_session(spark, tmp_path):
    deliver(spark, tmp_path, JOBS, [job(1)])
    stream = read_parquet_stream(
        spark, f"{tmp_path}/inbox", JOBS.schema, state_partitions=11
    )
    query = rollups.keep_daily_site_energy(
        stream, VersionedFolder(spark, f"{tmp_path}/table"), f"{tmp_path}/progress"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 11


def test_late_arriving_run_becomes_previous_run(spark, tmp_path):
    batches = [
        ([job(9, 110.0)], (1, 110, None, None)),
        ([job(1, 200.0), job(8, 1.0, is_valid=False)], (2, 110, 200, "green")),
        ([job(5, 100.0), job(2, 7.0)], (4, 110, 100, "red")),
    ]
    for runs, expected in batches:
        stream = deliver(spark, tmp_path, RUNS, runs)
        result_df = run_with_batch_replay(
            spark, rollups.keep_branch_regressions, stream, tmp_path
        )
        (branch,) = collect_rows(result_df)
        assert (
            branch["runs"],
            branch["current_j"],
            branch["prev_j"],
            branch["status"],
        ) == expected


def test_streaming_lake_refresh_matches_batch_refresh(spark, awkward_dir, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    sites = read_table(spark, awkward_dir, SITE_CONFIG)
    for files in split_first_and_later_cycles():
        feeds.refresh_lake(
            deliver(spark, tmp_path, RAW_FILES, files), lake, sites, f"{tmp_path}/p"
        ).awaitTermination()
    assert_same_rows(
        lake.file_summary().toArrow(),
        run_sql(ingestion_sql.REFRESH_LAKE_INCREMENTALLY, awkward_dir),
    )
