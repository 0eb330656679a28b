"""DuckDB SQL equivalents of the cleaning queries."""

from wattledger.schemas import ENERGY_COLUMNS, JOB_MEASURES
from wattledger.sources.duckdb_sql import (
    ZERO_FILLED_MEASURES,
    USABLE_JOBS_CTE,
    unpivot_sql,
    normalize_method_sql,
    trim_sql,
)

_CATEGORY = f"""CASE
    WHEN upper({trim_sql("category")}) NOT IN ('', 'NAN', 'NONE', 'UNKNOWN') THEN upper({trim_sql("category")})
    WHEN regexp_matches(lower(repo_name), 'hpc|biology|picasso|pipefunc') THEN 'HPC'
    WHEN contains(lower(repo_name), 'rl') THEN 'RL'
    WHEN regexp_matches(lower(repo_name), 'mlops|devops') THEN 'MLOPS'
    WHEN regexp_matches(lower(repo_name), 'ml|ai|llm|agent|anomaly') THEN 'ML' ELSE 'UNKNOWN' END"""
_PROJECT = f"CASE WHEN {trim_sql('project_name')} != '' THEN project_name ELSE upper(replace(repo_name, 'org_', '')) END"


def _zero_streaks_sql(table: str) -> str:
    """Build a subquery of a table's zero readings, where consecutive zeros share a ``streak`` ID."""
    return f"""(
        SELECT *, nth - row_number() OVER (PARTITION BY measure, job_name ORDER BY nth) AS streak
        FROM (
            SELECT *, row_number() OVER (PARTITION BY measure, job_name ORDER BY date, site, pipeline_id) AS nth
            FROM {unpivot_sql(table, JOB_MEASURES)})
        WHERE x = 0)"""


def _scores(table: str) -> str:
    return f"""(
        SELECT *, (x - avg(x) OVER w) / nullif(stddev_pop(x) OVER w, 0) AS z
        FROM {unpivot_sql(table, JOB_MEASURES)} WINDOW w AS (PARTITION BY measure))"""


WITH_CLEAN = f"""
WITH records AS (
    SELECT * REPLACE ({ZERO_FILLED_MEASURES}),
        row_number() OVER (ORDER BY job_name, date, site, pipeline_id, record_id) AS nth
    FROM lake_jobs
), readings AS (
    SELECT nth, job_name, measure, CASE WHEN x >= 0 THEN least(x, cap) END AS x
    FROM (
        SELECT *, quantile_cont(CASE WHEN x >= 0 THEN x END, 0.99::DOUBLE) OVER (PARTITION BY job_name, measure) AS cap
        FROM {unpivot_sql("records")})
), neighboured AS (
    SELECT *, last_value(x IGNORE NULLS) OVER back AS left_x, max(nth) FILTER (x IS NOT NULL) OVER back AS left_nth,
        last_value(x IGNORE NULLS) OVER ahead AS right_x, min(nth) FILTER (x IS NOT NULL) OVER ahead AS right_nth,
        max(nth) OVER ahead AS last_nth
    FROM readings
    WINDOW back AS (PARTITION BY job_name, measure ORDER BY nth),
        ahead AS (PARTITION BY job_name, measure ORDER BY nth DESC)
), gaps_filled AS (
    SELECT nth, measure, CASE
        WHEN x IS NOT NULL THEN x
        WHEN right_nth - left_nth - 1 <= 5 THEN left_x + (right_x - left_x) * (nth - left_nth) / (right_nth - left_nth)
        WHEN coalesce(right_nth - 1, last_nth) - left_nth <= 20 THEN left_x END AS x
    FROM neighboured
), energies AS (
    SELECT nth, {", ".join(f"max(x) FILTER (measure = '{name}') AS {name}" for name in ENERGY_COLUMNS)}
    FROM gaps_filled GROUP BY nth
), first_records AS (
    SELECT * EXCLUDE ({", ".join(ENERGY_COLUMNS)}) FROM records
    QUALIFY nth = min(nth) OVER (PARTITION BY pipeline_id, job_name, date, site)
), clean AS (
    SELECT record_id, date, pipeline_id, commit_id, repo_name, {_PROJECT} AS project_name, {_CATEGORY} AS category,
        branch, trigger, job_name, site, arch, {normalize_method_sql("measurement")} AS measurement_src,
        duration_s, cpu_j, ram_j, sd_j, nic_j, gpu_j, total_energy_j,
        total_energy_j = 0 AND duration_s > 10 AS zero_suspect, strftime(date, '%Y-%m') AS month,
        date_trunc('week', date)::DATE AS week, hour(date) AS hour
    FROM first_records JOIN energies USING (nth)
    WHERE date IS NOT NULL AND total_energy_j >= 0 AND total_energy_j < 1000000
)"""

CLEAN_JOBS = f"{WITH_CLEAN} SELECT * FROM clean"

FILL_JOB_LABELS = f"""
SELECT DISTINCT record_id, {_CATEGORY} AS category, {_PROJECT} AS project_name,
    {normalize_method_sql("measurement")} AS measurement_src
FROM lake_jobs"""

DATA_QUALITY_REPORT = f"""{WITH_CLEAN}
SELECT *, 100 * row_count / greatest(max(row_count) OVER (), 1) AS pct,
    CASE WHEN pct < 5 THEN 'green' WHEN pct < 20 THEN 'yellow' ELSE 'red' END AS status
FROM (
    SELECT 'total' AS metric, count(*) AS row_count FROM clean
    UNION ALL SELECT 'null_energy', count(*) FROM clean WHERE total_energy_j IS NULL
    UNION ALL SELECT 'zero_energy', count(*) FROM clean WHERE total_energy_j = 0
    UNION ALL SELECT 'zero_suspect', count(*) FROM clean WHERE zero_suspect
    UNION ALL SELECT 'msrc_unknown', count(*) FROM clean WHERE measurement_src = 'unknown'
    UNION ALL SELECT 'cat_unknown', count(*) FROM clean WHERE category = 'UNKNOWN'
    UNION ALL SELECT 'null_dates', count(*) FROM clean WHERE date IS NULL)"""

ANOMALY_REPORT = f"""{WITH_CLEAN}
SELECT measure, anomaly, count(*) AS row_count, (sum(count(*)) OVER (PARTITION BY anomaly))::BIGINT AS anomaly_total
FROM (
    SELECT measure, 'negative' AS anomaly FROM {unpivot_sql("clean", JOB_MEASURES)} WHERE x < 0
    UNION ALL SELECT measure, 'outlier' FROM {_scores("clean")} WHERE abs(z) > 3
    UNION ALL SELECT measure, 'zero_streak' FROM {_zero_streaks_sql("clean")}
        QUALIFY count(*) OVER (PARTITION BY measure, job_name, streak) >= 3)
GROUP BY measure, anomaly"""

CLEANING_FUNNEL = f"""{WITH_CLEAN}
SELECT (SELECT count(*) FROM lake_jobs) AS raw_rows, count(*) AS clean_rows,
    (SELECT count(*) FROM lake_jobs) - count(*) AS dropped_rows, coalesce(sum(total_energy_j) / 1000, 0) AS total_kj,
    min(date) AS first_date, max(date) AS last_date, count(DISTINCT site) AS site_count,
    coalesce(string_agg(DISTINCT site, ',' ORDER BY site), '') AS sites,
    count(*) FILTER (measurement_src = 'process') AS process_rows,
    count(*) FILTER (measurement_src = 'ebpf') AS ebpf_rows,
    count(*) FILTER (measurement_src = 'unknown') AS unknown_rows,
    100 * ebpf_rows / nullif(clean_rows, 0) AS ebpf_pct
FROM clean"""

EXPORT_MONTHLY_SUMMARY = f"""{WITH_CLEAN}
SELECT site, category, measurement_src, month, sum(total_energy_j) AS total_j, avg(total_energy_j) AS avg_j,
    count(*) AS jobs
FROM clean GROUP BY ALL"""

ZSCORE_OUTLIERS = f"{USABLE_JOBS_CTE} SELECT id, measure, x AS value, z FROM {_scores('usable')} WHERE abs(z) > 3"

ZERO_ENERGY_STREAKS = f"""{USABLE_JOBS_CTE}
SELECT measure, job_name, arg_min(id, nth) AS first_id, arg_max(id, nth) AS last_id, min(date) AS first_date,
    max(date) AS last_date, count(*) AS streak_rows
FROM {_zero_streaks_sql("usable")} GROUP BY measure, job_name, streak HAVING count(*) >= 3"""
