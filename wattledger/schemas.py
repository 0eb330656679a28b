"""Table definitions: columns, types and natural keys.

A run (one ``pipeline_id``) consists of jobs, and each job is measured per hardware component.
Column suffixes indicate the unit: ``_j`` joules, ``_w`` watts, ``_s`` seconds.
"""

from __future__ import annotations

from dataclasses import dataclass

COMPONENTS = ("cpu", "ram", "sd", "nic", "gpu")
COMPONENT_COLUMNS = tuple(f"{component}_j" for component in COMPONENTS)
ENERGY_COLUMN = "total_energy_j"
RUN_ENERGY_COLUMN = "total_pipeline_energy_j"
ENERGY_COLUMNS = (ENERGY_COLUMN, *COMPONENT_COLUMNS)
JOB_MEASURES = (*ENERGY_COLUMNS, "duration_s")
MEASUREMENT_METHODS = ("process", "ebpf")

# Sort order for job and branch history. Scheduled runs share a start time, so date needs tie-breakers.
HISTORY_ORDER = ("date", "site", "pipeline_id", "id")

# Plausibility thresholds: a job should use less than 1 MJ, and zero energy is suspect if it ran for over 10 s.
MAX_ENERGY_J = 1_000_000.0
SUSPECT_DURATION_S = 10.0


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, key columns, and a SQL bucket expression over the key columns."""

    name: str
    schema: str
    key: tuple[str, ...]
    bucket: str = "0"

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


@dataclass(frozen=True, kw_only=True)
class FactTable(Table):
    """A table of measurements loaded from a single raw file type."""

    file_type: str
    energy: str


def _date_bucket_expr(column: str, digits: int) -> str:
    """Build SQL that encodes a timestamp's UTC month (6 digits) or day (8 digits), e.g. 202604. Null maps to 0."""
    day = f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"
    return f"coalesce((year({day}) * 10000L + month({day}) * 100 + day({day})) div {10 ** (8 - digits)}, 0)"


_RUN_METADATA_DDL = (
    "date timestamp, pipeline_id string, commit_id string, repo_name string, "
    "project_name string, category string, branch string, trigger string"
)
_JOB_MEASURES_DDL = (
    "job_name string, duration_s double, cpu_j double, ram_j double, sd_j double, "
    "nic_j double, gpu_j double, total_energy_j double"
)
_PROVENANCE_DDL = (
    "site string, arch string, measurement_src string, source_file string, "
    "ingested_at timestamp, is_valid boolean, validation_flags string"
)

JOBS = FactTable(
    name="energy_jobs",
    schema=f"id bigint, {_RUN_METADATA_DDL}, {_JOB_MEASURES_DDL}, {_PROVENANCE_DDL}",
    key=("pipeline_id", "job_name", "site", "date"),
    bucket=_date_bucket_expr("date", 6),
    file_type="master",
    energy=ENERGY_COLUMN,
)
READINGS = FactTable(
    name="energy_granularity",
    schema=(
        f"id bigint, {_RUN_METADATA_DDL}, job_name string, component string, duration_s double, "
        f"avg_power_w double, total_energy_j double, samples int, {_PROVENANCE_DDL}"
    ),
    key=("pipeline_id", "job_name", "component", "site", "date"),
    bucket=_date_bucket_expr("date", 6),
    file_type="granularity",
    energy=ENERGY_COLUMN,
)
RUNS = FactTable(
    name="energy_runs",
    schema=f"id bigint, {_RUN_METADATA_DDL}, total_pipeline_energy_j double, {_PROVENANCE_DDL}",
    key=("pipeline_id", "site"),
    # The key has no date, so bucket by ID prefix: IDs increase, and runs in one cycle differ only in the last digits.
    bucket="pmod(xxhash64(left(pipeline_id, length(pipeline_id) - 4)), 1024)",
    file_type="pipeline",
    energy=RUN_ENERGY_COLUMN,
)
FACT_TABLES = (JOBS, READINGS, RUNS)

INGESTION_LOG = Table(
    name="ingestion_log",
    schema=(
        "id bigint, run_at timestamp, files_collected bigint, rows_ingested bigint, "
        "rows_rejected bigint, rows_duplicate bigint, errors bigint"
    ),
    key=("run_at",),
    bucket=_date_bucket_expr("run_at", 6),
)
STARTED_CYCLES = Table(
    name="begun_cycles",
    schema="run_at timestamp",
    key=("run_at",),
    bucket=_date_bucket_expr("run_at", 8),
)
LINEAGE = Table(
    name="data_lineage",
    schema=(
        "id bigint, file_id bigint, recorded_at timestamp, source_file string, site string, "
        "file_type string, checksum string, stamp bigint, rows_parsed bigint, rows_inserted bigint, "
        "rows_invalid bigint, notes string"
    ),
    key=("recorded_at", "source_file"),
    bucket=_date_bucket_expr("recorded_at", 8),
)
RAW_FILES = Table(
    name="raw_files",
    schema="file_id bigint, path string, collected_at timestamp, content string",
    key=("file_id",),
)
LAKE_JOBS = Table(
    name="lake_jobs",
    schema=(
        f"record_id bigint, {_RUN_METADATA_DDL}, {_JOB_MEASURES_DDL}, measurement string, site string, "
        "arch string, source_file string, converted_at timestamp"
    ),
    key=("record_id",),
)
FEATURE_REQUESTS = Table(
    name="feature_requests",
    schema="request_id bigint, job_name string, requested_at timestamp",
    key=("request_id",),
)
SITE_CONFIG = Table(
    name="site_config", schema="site string, arch string", key=("site",)
)
