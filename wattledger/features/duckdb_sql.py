"""DuckDB SQL equivalents of the feature queries."""

from wattledger.schemas import COMPONENT_COLUMNS
from wattledger.sources.duckdb_sql import USABLE_JOBS_CTE

_ROLLING_SPECS = [
    (name, window_size)
    for name in ("total_energy_j", "cpu_j", "ram_j")
    for window_size in (3, 7)
]

RATIO_COLUMNS = f"""energy_per_second, log_energy, sqrt_energy,
    {", ".join(f"{name}_ratio" for name in COMPONENT_COLUMNS)},
    cpu_ram_ratio, gpu_total_ratio, is_zero_energy, is_heavy_job, is_manual"""
HISTORY_COLUMNS = f"""{", ".join(f"{name}_roll{window_size}_mean, {name}_roll{window_size}_std" for name, window_size in _ROLLING_SPECS)},
    total_energy_lag1, total_energy_lag2"""
CONTEXT_COLUMNS = """energy_vs_site_avg, job_energy_percentile, energy_efficiency_score, pipeline_job_count,
    is_first_job, is_last_job"""
CODE_COLUMNS = "arch_code, msrc_code, category_code, job_encoded, repo_encoded"
_SERVED_COLUMNS = """energy_per_second, log_energy, cpu_ram_ratio, total_energy_lag1, total_energy_j_roll7_mean,
    energy_efficiency_score, arch_code, msrc_code, category_code"""


def features_sql(table: str, ranked: str = "total_energy_j") -> str:
    """Build a subquery that adds all features to ``table``. ``ranked`` is the energy expression used for ranking."""
    energy = "total_energy_j"
    ratio_exprs = [
        f"CASE WHEN {energy} = 0 THEN 0 ELSE {name} / {energy} END AS {name}_ratio"
        for name in COMPONENT_COLUMNS
    ]
    rolling_exprs = [
        f"""avg({name}) OVER (history ROWS {window_size - 1} PRECEDING) AS {name}_roll{window_size}_mean,
        coalesce(stddev_samp({name}) OVER (history ROWS {window_size - 1} PRECEDING), 0) AS {name}_roll{window_size}_std"""
        for name, window_size in _ROLLING_SPECS
    ]
    return f"""(
    SELECT *,
        CASE WHEN duration_s > 0 THEN {energy} / duration_s ELSE 0 END AS energy_per_second,
        ln(1 + {energy}) AS log_energy, sqrt({energy}) AS sqrt_energy, {", ".join(ratio_exprs)},
        cpu_j / nullif(ram_j + 1e-6, 0) AS cpu_ram_ratio, gpu_j / ({energy} + 1e-6) AS gpu_total_ratio,
        {energy} = 0 AS is_zero_energy, {ranked} > quantile_cont({ranked}, 0.75) OVER () AS is_heavy_job,
        coalesce(contains(lower(trigger), 'manual'), false) AS is_manual,
        {", ".join(rolling_exprs)},
        lag({energy}, 1, 0) OVER history AS total_energy_lag1, lag({energy}, 2, 0) OVER history AS total_energy_lag2,
        {energy} / nullif(avg({energy}) OVER (PARTITION BY site), 0) AS energy_vs_site_avg,
        (rank() OVER by_energy + count(*) OVER by_energy) / 2 / count(*) OVER (PARTITION BY job_name)
            AS job_energy_percentile,
        1 - ({energy} - min({energy}) OVER peers) / (max({energy}) OVER peers - min({energy}) OVER peers + 1e-9) AS energy_efficiency_score,
        count(*) OVER run AS pipeline_job_count,
        place = min(place) OVER run AS is_first_job, place = max(place) OVER run AS is_last_job,
        CASE WHEN arch IN ('aarch64', 'arm64') THEN 1 ELSE 0 END AS arch_code,
        CASE measurement_src WHEN 'process' THEN 0 WHEN 'ebpf' THEN 1 ELSE -1 END AS msrc_code,
        CASE WHEN category IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY category) - 1 END AS category_code,
        CASE WHEN job_name IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY job_name) - 1 END AS job_encoded,
        CASE WHEN repo_name IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY repo_name IS NULL, repo_place) - 1 END
            AS repo_encoded
    FROM (
        SELECT *, min(place) OVER (PARTITION BY repo_name) AS repo_place
        FROM (SELECT *, row_number() OVER (ORDER BY job_name, date, site, pipeline_id) AS place FROM {table}))
    WINDOW history AS (PARTITION BY job_name ORDER BY place), by_energy AS (PARTITION BY job_name ORDER BY {ranked}),
        peers AS (PARTITION BY category), run AS (PARTITION BY pipeline_id))"""


ENERGY_RATIO_FEATURES = (
    f"{USABLE_JOBS_CTE} SELECT id, {RATIO_COLUMNS} FROM {features_sql('usable')}"
)

ROLLING_LAG_FEATURES = (
    f"{USABLE_JOBS_CTE} SELECT id, {HISTORY_COLUMNS} FROM {features_sql('usable')}"
)

CONTEXT_FEATURES = (
    f"{USABLE_JOBS_CTE} SELECT id, {CONTEXT_COLUMNS} FROM {features_sql('usable')}"
)

LABEL_ENCODINGS = (
    f"{USABLE_JOBS_CTE} SELECT id, {CODE_COLUMNS} FROM {features_sql('usable')}"
)

POINT_IN_TIME_FEATURES = f"""{USABLE_JOBS_CTE}, matches AS (
    SELECT request_id, r.job_name, requested_at, u.id
    FROM feature_requests r LEFT JOIN usable u
        ON u.job_name = r.job_name AND u.date BETWEEN requested_at - INTERVAL 90 DAY AND requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY u.date DESC, u.site DESC, u.pipeline_id DESC) = 1
)
SELECT request_id, m.job_name, requested_at, id AS job_id, date AS feature_date, {_SERVED_COLUMNS}
FROM matches m LEFT JOIN {features_sql("usable")} USING (id)"""

MATERIALIZE_LATEST_FEATURES = f"""{USABLE_JOBS_CTE}
SELECT job_name, id AS job_id, date AS feature_date, {_SERVED_COLUMNS}
FROM {features_sql("usable")} WHERE date BETWEEN TIMESTAMPTZ '2026-03-31' AND TIMESTAMPTZ '2026-06-29'
QUALIFY place = max(place) OVER (PARTITION BY job_name)"""
