"""DuckDB reference SQL for the shared row filters and the database sync query.

Each package has a ``duckdb_sql`` module with plain SQL reference implementations of its queries,
not optimized for scale. The tests compare Spark results against them.
"""

from wattledger.schemas import ENERGY_COLUMNS, JOB_MEASURES


def _zero_non_finite_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN NOT isfinite({name}) THEN 0 ELSE {name} END AS {name}"
        for name in columns
    )


def unpivot_sql(table: str, columns: tuple[str, ...] = ENERGY_COLUMNS) -> str:
    """Build SQL that unpivots ``columns`` into ``measure`` (column name) and ``x`` (value)."""
    selects = [
        f"SELECT *, '{name}' AS measure, {name} AS x FROM {table}" for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def trim_sql(expr: str) -> str:
    whitespace = r"[\s\x0B\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def normalize_method_sql(raw_method: str) -> str:
    normalized = f"lower({trim_sql(raw_method)})"
    return f"""CASE WHEN {normalized} IN ('ebpf', 'bpf') THEN 'ebpf'
        WHEN {normalized} IN ('process', 'proc') THEN 'process' ELSE 'unknown' END"""


ZERO_FILLED_MEASURES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} ELSE 0 END AS {name}"
    for name in JOB_MEASURES
)

VALID_JOBS = f"(SELECT * REPLACE ({_zero_non_finite_sql(*JOB_MEASURES)}) FROM energy_jobs WHERE is_valid)"
VALID_READINGS = f"""(
    SELECT * REPLACE ({_zero_non_finite_sql("avg_power_w", "total_energy_j")}) FROM energy_granularity WHERE is_valid)"""
VALID_RUNS = f"(SELECT * REPLACE ({_zero_non_finite_sql('total_pipeline_energy_j')}) FROM energy_runs WHERE is_valid)"

USABLE_JOBS_CTE = f"""
WITH usable AS (
    SELECT *, total_energy_j AS e, CASE WHEN duration_s > 0 THEN total_energy_j / duration_s ELSE 0 END AS watts
    FROM (SELECT * REPLACE ({ZERO_FILLED_MEASURES}) FROM energy_jobs WHERE is_valid)
    WHERE total_energy_j >= 0 AND total_energy_j < 1000000
)"""

# Round-trip check: the summary read back from the database must match this summary of the source tables.
SYNC_DATABASE_TABLES = f"""
SELECT table_name, site, count(*) AS row_count, sum(e) AS energy_j, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT branch) AS branches
FROM (
    SELECT 'energy_jobs' AS table_name, site, date, branch, total_energy_j AS e FROM {VALID_JOBS}
    UNION ALL SELECT 'energy_granularity', site, date, branch, total_energy_j FROM {VALID_READINGS}
    UNION ALL SELECT 'energy_runs', site, date, branch, total_pipeline_energy_j FROM {VALID_RUNS}
) GROUP BY ALL"""
