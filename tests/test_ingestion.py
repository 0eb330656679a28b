"""Tests for the ingestion service, data lake, maintenance and source fallback. All CSV contents are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.plans import get_query_plan
from tests.support.sql_comparison import assert_same_rows, run_sql
from tests.support.tables import (
    at,
    collect_column,
    create_df,
    job,
    collect_rows,
    write_files,
)
from wattledger.ingestion import duckdb_sql, fallback, maintenance, records
from wattledger.ingestion import lake as lake_module
from wattledger.ingestion.catalog import catalog
from wattledger.ingestion.lake import Lake, convert_folder
from wattledger.schemas import (
    FACT_TABLES,
    INGESTION_LOG,
    JOBS,
    LAKE_JOBS,
    LINEAGE,
    RAW_FILES,
    READINGS,
    RUNS,
    SITE_CONFIG,
)
from wattledger.sources.raw_zone import RawZone
from wattledger.sources.tables import read_table

JOB_FILE = "raw/north/master_energy_database.csv"
HEADER = "date,pipeline_id,job_name,duration_s,total_energy_j\n"
APRIL = "2026-04-01,1,build,5,10\n"
MAY = "2026-05-01,2,build,5,20\n"
UNDATED = "soon,3,build,5,30\n"
LOG_COUNTS = (
    "files_collected",
    "rows_ingested",
    "rows_rejected",
    "rows_duplicate",
    "errors",
)


@pytest.fixture
def sites(spark):
    return create_df(spark, SITE_CONFIG, [{"site": "north", "arch": "aarch64"}])


@pytest.fixture
def raw_root(tmp_path):
    """Write two collection cycles. The second has new job rows, a corrected record and an unreadable file."""
    files = {
        f"cycle=20260629T000500Z/{JOB_FILE}": (HEADER + APRIL + APRIL).encode(),
        "cycle=20260629T000500Z/raw/south/a/b/history_unit_test_cpu.csv": (
            HEADER + APRIL
        ).encode(),
        "cycle=20260629T000500Z/raw/south/notes.csv": b"text",
        f"cycle=20260629T001000Z/{JOB_FILE}": (
            HEADER + APRIL.replace(",10", ",99") + MAY + UNDATED
        ).encode(),
        "cycle=20260629T001000Z/raw/north/pipeline_summary.csv": None,
        "cycle=20260629T001000Z/raw/north/pipeline_summary.csv.lock": b"1",
    }
    return write_files(tmp_path / "zone", files)


def create_raw_zone(spark, contents, cycle=0):
    collected_at = at("2026-06-29") + timedelta(minutes=5 * cycle)
    files = [
        {
            "file_id": 100 * cycle + n,
            "path": path,
            "collected_at": collected_at,
            "content": content,
        }
        for n, (path, content) in enumerate(contents.items())
    ]
    return RawZone.from_table(create_df(spark, RAW_FILES, files))


def assert_fully_ingested(store):
    log = collect_rows(store.read(INGESTION_LOG), "run_at")
    assert [[row[name] for name in LOG_COUNTS] for row in log] == [
        [3, 2, 0, 1, 0],
        [2, 1, 1, 1, 1],
    ]
    assert collect_column(store.read(JOBS), "total_energy_j") == [10, 20, 30]
    assert collect_column(
        store.read(LINEAGE), "rows_inserted", "recorded_at", "source_file"
    ) == [1, 1, 2, 0]
    (reading,) = collect_rows(
        store.read(READINGS).select("job_name", "component", "site", "arch")
    )
    assert list(reading.values()) == ["unit_test", "cpu", "south", "x86_64"]


def test_catalog_parses_metadata_from_paths(spark, sites):
    expected = {
        "data/raw/north/x/history_unit_test_cpu.csv": [
            "granularity",
            "north",
            "aarch64",
            "unit_test",
            "cpu",
        ],
        "draw/north/history_lint.csv": [
            "granularity",
            "unknown",
            "x86_64",
            "lint",
            "unknown",
        ],
        "raw/a/raw/north/pipeline_summary.csv": ["pipeline", "a", "x86_64", None, None],
        "raw/north/pipelineXsummary.csv": ["unknown", "north", "aarch64", None, None],
    }
    files = collect_rows(
        catalog(
            create_raw_zone(spark, dict.fromkeys([*expected, "raw/north/a.CSV"], "")),
            sites,
        )
    )
    assert {row["path"]: list(row.values())[2:7] for row in files} == expected


def test_validation_boundaries(spark):
    expected = {
        "2026-04-01,1,a,10,0": (True, ""),
        "2026-04-01,,a,11,0": (True, "missing_pipeline_id,zero_energy_suspect"),
        "2026-04-01,1,a,5,1000000": (True, ""),
        "2026-04-01,1,a,5,1000001": (False, "energy_outlier"),
        ",1,a,-1,-1": (False, "missing_date,negative_energy,negative_duration"),
    }
    zone = create_raw_zone(spark, {JOB_FILE: HEADER + "\n".join(expected)})
    validated_rows = collect_rows(
        records.validate(records.normalize(records.parse(zone))), "line_no"
    )
    assert [
        (row["is_valid"], row["validation_flags"]) for row in validated_rows
    ] == list(expected.values())


def test_lake_conversion_is_partitioned_and_idempotent(
    spark, raw_root, sites, tmp_path
):
    lake = convert_folder(spark, raw_root, str(tmp_path / "lake"), sites)
    written_files = set((tmp_path / "lake").rglob("*.parquet"))
    convert_folder(spark, raw_root, lake.root, sites)

    assert set((tmp_path / "lake").rglob("*.parquet")) == written_files
    assert {
        str(path.parent.relative_to(lake.root))
        for path in written_files
        if ".zstd." in path.name
    } == {
        "master/site=north/year=2026/month=4",
        "master/site=north/year=2026/month=5",
        "master/site=north/year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__",
        "granularity/site=south/year=2026/month=4",
    }
    assert collect_column(lake.read(JOBS), "total_energy_j") == [20, 30, 99]
    assert "PartitionFilters: [isnotnull(month" in get_query_plan(
        lake.read(JOBS).where("month = 4")
    )


def test_unknown_columns_are_preserved_without_overwriting_lake_columns(
    spark, sites, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    lake.convert(
        create_raw_zone(
            spark, {JOB_FILE: "Fan-RPM,site,,job_name,fan rpm\n1, moon ,2,a,3,4\n5,\n"}
        ),
        sites,
    )
    rows = [
        (row.site, row.extra) for row in lake.read(JOBS).orderBy("line_no").collect()
    ]
    assert rows == [
        ("north", {"site": "moon", "fan_rpm": "3"}),
        ("north", {"site": ""}),
    ]


def test_changed_file_replaces_only_its_own_rows(spark, sites, tmp_path):
    lake = Lake(spark, str(tmp_path))
    backup_file = "raw/north/backup/master_energy_database.csv"
    cycles = [
        ({JOB_FILE: HEADER + APRIL + MAY, backup_file: HEADER + APRIL}, [10, 10, 20]),
        ({JOB_FILE: HEADER + UNDATED, backup_file: HEADER}, [10, 30]),
        ({JOB_FILE: HEADER + APRIL + MAY, backup_file: None}, [10, 30]),
    ]
    for cycle, (contents, expected_energies) in enumerate(cycles):
        lake.refresh(create_raw_zone(spark, contents, cycle), sites)
        assert collect_column(lake.read(JOBS), "total_energy_j") == expected_energies

    lake.compact(JOBS)
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/master.compacted"), "total_energy_j"
    ) == [10, 30]
    lake.refresh(create_raw_zone(spark, {backup_file: HEADER + MAY}, cycle=3), sites)
    assert collect_column(lake.read(JOBS), "total_energy_j") == [20, 30]


def test_per_cycle_refresh_matches_backfill(spark, awkward_dir, tmp_path):
    zone = RawZone.from_table(read_table(spark, awkward_dir, RAW_FILES))
    lake = Lake(spark, str(tmp_path))
    for cycle in collect_column(
        zone.files.select("collected_at").distinct(), "collected_at"
    ):
        lake.refresh(
            zone.where(F.col("collected_at") == cycle),
            read_table(spark, awkward_dir, SITE_CONFIG),
        )
    assert_same_rows(
        lake.file_summary().toArrow(),
        run_sql(duckdb_sql.REFRESH_LAKE_INCREMENTALLY, awkward_dir),
    )


def test_interrupted_conversion_exposes_no_uncommitted_rows(
    spark, sites, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    updated_zone = create_raw_zone(spark, {JOB_FILE: HEADER + APRIL + MAY}, cycle=1)
    lake.refresh(create_raw_zone(spark, {JOB_FILE: HEADER + APRIL}), sites)
    original_append = lake_module._append_partitioned

    def append_then_fail(df, folder):
        original_append(df, folder)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake_module, "_append_partitioned", append_then_fail)
        lake.refresh(updated_zone, sites)
    assert collect_column(lake.read(JOBS), "total_energy_j") == [10]

    lake.refresh(updated_zone, sites)
    assert collect_column(lake.read(JOBS), "total_energy_j") == [10, 20]


def test_fallback_sources_return_same_schema(spark, sites, tmp_path):
    zone = create_raw_zone(spark, {JOB_FILE: HEADER + MAY + APRIL})
    lake = Lake(spark, str(tmp_path / "lake"))
    (tmp_path / "energy_jobs.parquet").write_text("made-up damage")
    sources = {
        "missing": lambda: fallback.load_from_store(
            read_table(spark, str(tmp_path / "nowhere"), JOBS)
        ),
        "damaged": lambda: fallback.load_from_store(
            read_table(spark, str(tmp_path), JOBS)
        ),
        "invalid": lambda: fallback.load_from_store(
            create_df(spark, JOBS, [job(1, is_valid=False)])
        ),
        "lake": lambda: fallback.load_from_lake(lake),
    }

    def assert_loads_from(expected_source, expected_energies):
        result = fallback.load_first_available(spark, sources)
        assert (result.source, dict(result.rows.dtypes)) == (
            expected_source,
            LAKE_JOBS.types,
        )
        assert (
            collect_column(result.rows, "total_energy_j", "record_id")
            == expected_energies
        )

    assert_loads_from("none", [])
    sources["csv"] = lambda: fallback.load_from_raw_files(zone, sites)
    assert_loads_from("csv", [20, 10])
    lake.convert(zone, sites)
    assert_loads_from("lake", [20, 10])
    sources = {
        "store": lambda: fallback.load_from_store(create_df(spark, JOBS, [job(1, 7.0)]))
    } | sources
    assert_loads_from("store", [7])
