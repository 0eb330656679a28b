"""Builders for small test tables. All data, including the malformed CSV content, is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattledger import schemas
from wattledger.schemas import Table

ALL_TABLES = (
    *schemas.FACT_TABLES,
    schemas.INGESTION_LOG,
    schemas.LINEAGE,
    schemas.RAW_FILES,
    schemas.LAKE_JOBS,
    schemas.FEATURE_REQUESTS,
    schemas.SITE_CONFIG,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_NAN, _INF = float("nan"), float("inf")


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(table, rows))


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    rows = (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()
    return [
        {
            name: v.astimezone(UTC) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in rows
    ]


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in collect_rows(df, *(order_by or (column,)))]


def job(job_id: int, energy: float | None = 1.0, **overrides: object) -> dict:
    """Build a valid job, run or reading record that starts ``job_id`` minutes after 2026-04-01 00:00 UTC."""
    defaults = {
        "id": job_id,
        "record_id": job_id,
        "date": at("2026-04-01") + timedelta(minutes=job_id),
        "pipeline_id": str(job_id),
        "commit_id": f"c{job_id}",
        "repo_name": "org_site",
        "branch": "main",
        "category": "WEB",
        "job_name": "build",
        "component": "cpu",
        "site": "north",
        "arch": "x86_64",
        "measurement_src": "ebpf",
        "source_file": "raw/north/master_energy_database.csv",
        "converted_at": at("2026-06-01"),
        "is_valid": True,
        "duration_s": 5.0,
        **dict.fromkeys(schemas.COMPONENT_COLUMNS, 1.0),
        schemas.ENERGY_COLUMN: energy,
        schemas.RUN_ENERGY_COLUMN: energy,
    }
    return defaults | overrides


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def write_files(
    root: Path, contents: Mapping[str, str | bytes | None], mtime: int = 1_000
) -> str:
    """Write files with ``mtime`` in epoch seconds. None creates a named pipe to simulate an unreadable file."""
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).unlink(missing_ok=True)
        if content is None:
            os.mkfifo(root / name)
        else:
            (root / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
            os.utime(root / name, (mtime, mtime))
    return str(root)


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    """Generate tables with nulls, non-finite values, ties, hot keys, unusual text and rows on every time boundary.

    Measures are multiples of 0.25, so floating-point sums are exact and equal sums are true ties.
    """
    rng = random.Random(seed)
    boundaries = [
        at(f"2026-{day}")
        for day in ("03-31", "05-01", "05-30", "06-22", "06-28", "06-29")
    ]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    timestamps += [
        at("2026-01-05") + timedelta(hours=rng.randrange(4300)) for _ in range(60)
    ] + [at("2025-06-15")]
    # The last two names sort differently by code point and by UTF-16 code unit.
    job_names = ["build"] * 5 + [
        "Build",
        "lint",
        " lint",
        "",
        'say "hi", twice',
        "x" * 300,
        "\uff5e",
        "\U0001f680",
    ]
    repos = ["org_mono"] * 6 + [
        "org_HPC-mesh",
        "fork_org_mlops",
        "org_world",
        "",
        *[f"org_r{n}" for n in range(9)],
    ]
    sites = ["north", "north", "North", "süd", "annex-2"]

    def random_reading(zero_rate: float = 0.15) -> float | None:
        draw = rng.random()
        if draw < 0.08:
            return rng.choice([None, _NAN, _INF, -_INF, -2.5, -0.0, 1e6, 3e6])
        return 0.0 if draw < 0.08 + zero_rate else rng.randrange(1, 400) / 4

    def random_measures() -> dict:
        return {
            name: random_reading(0.6 if name == "gpu_j" else 0.15)
            for name in (*schemas.JOB_MEASURES, "avg_power_w")
        }

    def random_run(run_id: int) -> dict:
        return {
            "date": rng.choice(timestamps),
            "pipeline_id": rng.choice([str(run_id)] * 8 + ["", str(run_id - 1)]),
            "commit_id": rng.choice([f"c{run_id // 2}"] * 6 + [None, ""]),
            "repo_name": rng.choice(repos),
            "project_name": rng.choice(
                ["Mono", " padded ", None, "", "\t\u00a0", "null"]
            ),
            "category": rng.choice(
                [
                    "ML",
                    "ML",
                    "HPC",
                    "ml",
                    " nan\u2003",
                    "NULL",
                    "UNKNOWN",
                    'a,"b"',
                    "",
                    None,
                ]
            ),
            "branch": rng.choice(
                ["main"] * 12 + [None, "", "Main", *[f"b{n}" for n in range(12)]]
            ),
            "trigger": rng.choice(["push", "push", "Web-MANUAL", "auto", "", None]),
            "site": rng.choice(sites),
            "arch": rng.choice(["x86_64", "aarch64", "arm64", " ", "", None]),
            "measurement_src": rng.choice(
                ["process", "process", "ebpf", "ebpf", "EBPF", "unknown", "", None]
            ),
            "measurement": rng.choice(["eBPF", " BPF\t", "proc", "meter", "", None]),
            "source_file": "earlier.csv",
            "converted_at": at("2026-06-01"),
            schemas.RUN_ENERGY_COLUMN: random_reading(),
        }

    def to_fact_rows(table: Table, rows: list[dict]) -> list[dict]:
        deduplicated = list(
            {tuple(row[name] for name in table.key): row for row in rows}.values()
        )
        rng.shuffle(deduplicated)
        validity_flags = [True] * 10 + [False, None]
        return [
            row | {"id": 3 * n, "is_valid": rng.choice(validity_flags)}
            for n, row in enumerate(deduplicated)
        ]

    runs = [random_run(run_id) for run_id in range(220)]
    jobs = [
        run | random_measures() | {"job_name": rng.choice(job_names)}
        for run in runs[10:]
        for _ in range(rng.randrange(6))
    ]
    readings = [
        job_row | random_measures() | {"component": component}
        for job_row in jobs
        for component in rng.sample(
            [*schemas.COMPONENTS, "CPU", "unknown"], rng.randrange(3)
        )
    ]

    def random_count() -> int | None:
        return rng.choice([0, 0, None, *[rng.randrange(500) for _ in range(5)]])

    log_count_cols = schemas.INGESTION_LOG.columns[2:]
    lineage_count_cols = ("rows_parsed", "rows_inserted", "rows_invalid")
    nullable_timestamps = [*timestamps, None]
    requests = [
        {
            "request_id": n,
            "job_name": rng.choice([*job_names, "never ran", None]),
            "requested_at": rng.choice(
                [
                    rng.choice(nullable_timestamps),
                    rng.choice(timestamps) + timedelta(days=90),
                ]
            ),
        }
        for n in range(300)
    ]
    return {
        schemas.RUNS: to_fact_rows(schemas.RUNS, runs[:-10]),
        schemas.JOBS: to_fact_rows(schemas.JOBS, jobs[15:]),
        schemas.READINGS: to_fact_rows(schemas.READINGS, readings),
        schemas.LAKE_JOBS: _generate_lake_records(rng, jobs),
        schemas.RAW_FILES: _generate_raw_files(rng),
        schemas.FEATURE_REQUESTS: requests + requests[:20],
        schemas.SITE_CONFIG: [
            {"site": "north", "arch": "aarch64"},
            {"site": "idle", "arch": "riscv64"},
        ],
        schemas.INGESTION_LOG: [
            {
                "id": n,
                "run_at": rng.choice(nullable_timestamps),
                **{name: random_count() for name in log_count_cols},
            }
            for n in range(150)
        ],
        schemas.LINEAGE: [
            {
                "id": n,
                "recorded_at": rng.choice(nullable_timestamps),
                "source_file": rng.choice(["a.csv", "ingestion_log_seed"]),
                "site": rng.choice(sites),
                "file_type": rng.choice(["master", "granularity", "pipeline"]),
                **{name: random_count() for name in lineage_count_cols},
            }
            for n in range(40)
        ],
    }


def _generate_lake_records(rng: random.Random, jobs: list[dict]) -> list[dict]:
    """Generate records with meter outages around the gap-fill limits, null keys and one record duplicated 300 times."""
    records = [
        row | {"record_id": n, "arch": row["arch"] or "x86_64"}
        for n, row in enumerate(jobs)
    ]
    builds = [record for record in records if record["job_name"] == "build"]
    builds.sort(
        key=lambda record: (record["date"], record["site"], record["pipeline_id"])
    )
    for column in ("cpu_j", schemas.ENERGY_COLUMN):
        start = rng.randrange(2)
        for gap_length in (2, 1, 4, 5, 6, 19, 20, 21):
            for record in builds[start : start + gap_length] + builds[-3:]:
                record[column] = -1.0
            start += gap_length + rng.randrange(1, 9)
    for column in ("date", "pipeline_id", "job_name", "repo_name"):
        for record in rng.sample(records, 12):
            record[column] = None
    return records + rng.sample(records, 30) + [builds[-10]] * 300


def _generate_raw_files(rng: random.Random) -> list[dict]:
    """Generate snapshots of every file type over three collection cycles.

    Later snapshots are unchanged, appended to, truncated or unreadable.
    """
    numbers = [
        "12.5",
        "0",
        "5.",
        ".5",
        "+3e1",
        '"1,5"',
        "-4",
        "1000000",
        "1000000.5",
        "1e999",
        "3e9",
    ]
    numbers += ["NaN", "7d", "1 2", ""]
    column_values = {
        "date": [
            *[f"2026-0{month}-01_10:00:00" for month in (4, 5, 6)] * 3,
            *(
                "2026-04-30T23:59:59.1234567",
                "2026-04-01 9:05",
                "2026-03-08 02:30:00",
                "2026-04-01",
                " 2026-05-01\t",
            ),
            *("2026-02-30", "2026-04-01 24:00:00", "2026-04-01 10:00:60"),
            *("2026-04-01T10:00", "2026-04-01T10:00:00Z", ""),
        ],
        "pipeline_id": [*map(str, range(200, 240)), ""],
        "Commit-ID": ["abc", '"a""b"', '""'],
        "repo_name": [
            "org_hpc-ml",
            "org_mlops",
            "org_DevOps",
            "org_verl",
            "fork_org_web",
            "",
        ],
        "project_name": ["P", ' "a, b"', "null", "NULL", ""],
        "category": ["ia", "null", "NULL", "", "\u3000"],
        "branch": ["main", '" 修复 "'],
        "trigger": ["push", ""],
        " Job Name ": ["build", "Build", ""],
        "measurement": ["eBPF", " proc ", "meter", ""],
        "measurement_source": ["bpf", "process"],
        **dict.fromkeys(
            ("duration_s", "CPU-J", "cpu_j", "ram_j", "avg_power_w", "samples"), numbers
        ),
        **dict.fromkeys((schemas.ENERGY_COLUMN, schemas.RUN_ENERGY_COLUMN), numbers),
    }

    def random_lines(header: list[str]) -> list[str]:
        well_formed = [
            ",".join(rng.choice(column_values[name]) for name in header)
            for _ in range(rng.randrange(4, 25))
        ]
        bad_lines = [
            "",
            " ",
            well_formed[0],
            well_formed[1][:25],
            well_formed[2] + ",extra",
        ]
        bad_lines += ['a"b,1', '"open,1', '"shut"x,1', ",".join(header)]
        return well_formed + rng.sample(bad_lines, 4)

    file_names = (
        "master_energy_database.csv",
        "pipeline_summary.csv",
        "history_unit_test_cpu.csv",
        "history_lint.csv",
    )
    folders = (
        "data/raw/north/_n",
        "data/raw/north/old rack/a+b%20",
        "data/raw/süd/raw/x",
        "data/.in:1",
        "raw/a=b [1]",
    )
    paths = [f"{folder}/{name}" for folder in folders for name in file_names]
    unrecognized_names = (
        "sensors.csv",
        "history_.csv",
        "history_a.csv.lock",
        "history_a.CSV",
    )
    paths += [f"data/raw/north/{name}" for name in unrecognized_names]
    snapshots = []
    for path in paths:
        header = [
            name
            for name in rng.sample(list(column_values), len(column_values))
            if rng.random() < 0.9
        ]
        eol = rng.choice(["\n", "\r\n"])
        original = (
            rng.choice(["", "", "", eol, '"'])
            + eol.join([",".join(header), *random_lines(header)])
            + eol
        )
        versions = [
            original,
            original,
            original + eol.join(random_lines(header)),
            ",".join(header),
            "",
            None,
        ]
        for cycle in range(3):
            content = rng.choice(versions) if cycle else original
            collected_at = at("2026-06-29") + timedelta(minutes=5 * cycle)
            snapshots.append(
                {"path": path, "collected_at": collected_at, "content": content}
            )
    snapshots.append(
        {
            "path": "data/raw/north/idle.lock",
            "collected_at": at("2026-06-29T01:00:00.5"),
            "content": "1",
        }
    )
    return [
        snapshot | {"file_id": 7 * n}
        for n, snapshot in enumerate(rng.sample(snapshots, len(snapshots)))
    ]
