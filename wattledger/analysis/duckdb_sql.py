"""DuckDB SQL equivalents of the analysis queries."""

from wattledger.schemas import COMPONENT_COLUMNS, COMPONENTS
from wattledger.sources.duckdb_sql import (
    VALID_READINGS,
    VALID_RUNS,
    USABLE_JOBS_CTE,
    unpivot_sql,
)

_SUMMARY_AGGREGATES = "sum(e) AS total_j, avg(e) AS avg_j, median(e) AS median_j, stddev_samp(e) AS std_j, count(*) AS job_runs"
_ENERGY_SHARE = "100 * sum(e) / nullif((SELECT sum(e) FROM usable), 0)"
_COMPONENT_SUMS = f"[{', '.join(f'sum({name})' for name in COMPONENT_COLUMNS)}]"
_DOMINANT_COMPONENT = (
    f"{list(COMPONENTS)}[list_position({_COMPONENT_SUMS}, list_max({_COMPONENT_SUMS}))]"
)

SITE_AND_ARCH_STATS = f"""{USABLE_JOBS_CTE}
SELECT dimension, value, {_SUMMARY_AGGREGATES}, sum(duration_s) AS total_duration_s,
    row_number() OVER (PARTITION BY dimension ORDER BY avg(e), value) AS efficiency_rank
FROM (SELECT 'site' AS dimension, site AS value, * FROM usable UNION ALL SELECT 'arch', arch, * FROM usable)
GROUP BY dimension, value"""

RANK_JOBS = f"""{USABLE_JOBS_CTE}, summary AS (
    SELECT job_name, {_SUMMARY_AGGREGATES}, bool_or(e = 0 AND duration_s > 10) AS any_zero_suspect FROM usable GROUP BY job_name
)
SELECT 'mean' AS ranking, row_number() OVER (ORDER BY round(avg_j, 6) DESC, job_name) AS position, *
FROM summary QUALIFY position <= 10
UNION ALL
SELECT 'median', row_number() OVER (ORDER BY round(median_j, 6) DESC, job_name) AS position, *
FROM summary QUALIFY position <= 8"""

REPO_PROFILE = f"""{USABLE_JOBS_CTE}
SELECT repo_name, replace(repo_name, 'org_', '') AS repo_short, {_SUMMARY_AGGREGATES}, avg(duration_s) AS avg_duration_s,
    {_ENERGY_SHARE} AS energy_share_pct, std_j / (avg_j + 1e-9) AS cv,
    CASE WHEN cv > 1 THEN 'high' WHEN cv > 0.5 THEN 'medium' ELSE 'low' END AS variability,
    {_DOMINANT_COMPONENT} AS dominant_component
FROM usable GROUP BY repo_name"""

CATEGORY_PROFILE = f"""{USABLE_JOBS_CTE}
SELECT category, {_SUMMARY_AGGREGATES}, count(DISTINCT repo_name) AS n_projects, {_ENERGY_SHARE} AS energy_share_pct
FROM usable GROUP BY category"""

COMPONENT_MIX = f"""{USABLE_JOBS_CTE}, parts AS (
    SELECT repo_name, category, measure[:-3] AS component, x FROM {unpivot_sql("usable", COMPONENT_COLUMNS)}
)
SELECT scope, value, component, sum(x) AS energy_j,
    100 * sum(x) / nullif(sum(sum(x)) OVER (PARTITION BY scope, value), 0) AS share_pct
FROM (
    SELECT 'repo' AS scope, repo_name AS value, component, x FROM parts
    UNION ALL SELECT 'category', category, component, x FROM parts
    UNION ALL SELECT 'all', NULL, component, coalesce(total_energy_j, 0) FROM {VALID_READINGS}
    UNION ALL SELECT 'all', NULL, component, x FROM parts WHERE NOT EXISTS {VALID_READINGS})
GROUP BY scope, value, component"""

RUN_ENERGY_STATS = f"""
WITH runs AS (SELECT *, total_pipeline_energy_j AS e FROM {VALID_RUNS})
SELECT scope, value, count(*) AS runs, avg(e) AS avg_j, median(e) AS median_j, min(e) AS min_j, max(e) AS max_j,
    max(e) - min(e) AS range_j,
    CASE WHEN scope = 'repo' AND row_number() OVER w <= 10 THEN row_number() OVER w END AS top_rank
FROM (
    SELECT 'repo' AS scope, repo_name AS value, e FROM runs
    UNION ALL SELECT 'trigger', trigger, e FROM runs
    UNION ALL SELECT 'all', NULL, e FROM runs)
GROUP BY scope, value WINDOW w AS (PARTITION BY scope ORDER BY avg(e) DESC NULLS LAST, value)"""

MONTHLY_CATEGORY_TREND = f"""{USABLE_JOBS_CTE}, months AS (
    SELECT *, lag(month_total_j) OVER (ORDER BY month) AS previous
    FROM (SELECT strftime(date, '%Y-%m') AS month, sum(e) AS month_total_j FROM usable GROUP BY ALL)
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM usable)) AS category FROM months
)
SELECT month, g.category, coalesce(sum(e), 0) AS energy_j, month_total_j,
    100 * (month_total_j - previous) / nullif(previous, 0) AS month_change_pct
FROM grid g LEFT JOIN usable u ON strftime(u.date, '%Y-%m') = g.month AND u.category IS NOT DISTINCT FROM g.category
GROUP BY ALL"""

COMPARE_MONTHS = f"""{USABLE_JOBS_CTE}
SELECT job_name, count(*) FILTER (month = '2026-04') AS first_runs, avg(e) FILTER (month = '2026-04') AS first_avg_j,
    count(*) FILTER (month = '2026-05') AS second_runs, avg(e) FILTER (month = '2026-05') AS second_avg_j
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM usable) GROUP BY job_name"""

MONTH_DEEP_DIVE = f"""{USABLE_JOBS_CTE}, june AS (
    SELECT *, date::DATE AS day FROM usable WHERE strftime(date, '%Y-%m') = '2026-06'
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM june
)
SELECT 'total' AS section, '2026-06' AS label, sum(e) AS energy_j, count(*) AS jobs FROM june HAVING count(*) > 0
UNION ALL SELECT 'day', day::VARCHAR, coalesce(sum(e), 0), count(e) FROM days LEFT JOIN june USING (day) GROUP BY day
UNION ALL (SELECT 'repo', repo_name, sum(e), count(*) FROM june GROUP BY repo_name ORDER BY 3 DESC, 2 LIMIT 8)
UNION ALL SELECT 'trigger', trigger, sum(e), count(*) FROM june GROUP BY trigger
UNION ALL SELECT 'category', category, sum(e), count(*) FROM june GROUP BY category"""

ENERGY_HEATMAPS = f"""{USABLE_JOBS_CTE}, points AS (
    SELECT 'job_hour' AS matrix, job_name AS row_label, strftime(date, '%H') AS column_label, e FROM usable
    UNION ALL SELECT 'hour_site', strftime(date, '%H'), site, e FROM usable WHERE strftime(date, '%Y-%m') = '2026-06'
    UNION ALL SELECT 'category_site', category, site, e FROM usable
    UNION ALL SELECT 'site_method', site, measurement_src, e FROM usable WHERE measurement_src IN ('process', 'ebpf')
), grid AS (
    SELECT * FROM (SELECT DISTINCT matrix, row_label FROM points)
    JOIN (SELECT DISTINCT matrix, column_label FROM points) USING (matrix)
)
SELECT g.*, coalesce(CASE WHEN g.matrix IN ('job_hour', 'site_method') THEN avg(e) ELSE sum(e) END, 0) AS energy_j,
    count(e) AS jobs
FROM grid g LEFT JOIN points p
    ON p.matrix = g.matrix AND p.row_label IS NOT DISTINCT FROM g.row_label AND p.column_label = g.column_label
GROUP BY g.matrix, g.row_label, g.column_label"""

WEEKLY_ENERGY_SERIES = f"""{USABLE_JOBS_CTE}, dated AS (
    SELECT *, date_trunc('week', date)::DATE AS week_start FROM usable
), weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM dated
)
SELECT 'repo' AS scope, repo_name, week_start, week_start + 6 AS week_end, sum(e) AS total_j, avg(e) AS avg_j,
    count(*) AS jobs
FROM dated GROUP BY repo_name, week_start
UNION ALL
SELECT 'all', NULL, week_start, week_start + 6, coalesce(sum(e), 0), avg(e), count(e)
FROM weeks LEFT JOIN dated USING (week_start) GROUP BY week_start"""

OPTIMIZATION_REPORT = f"""{USABLE_JOBS_CTE}
(SELECT 'costliest_job' AS finding, job_name AS subject, sum(e) AS value, {_ENERGY_SHARE} AS share_pct
    FROM usable GROUP BY job_name ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL
(SELECT 'costliest_repo', repo_name, sum(e), {_ENERGY_SHARE} FROM usable GROUP BY repo_name ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL
SELECT 'dominant_component', {_DOMINANT_COMPONENT} || '_j', list_max({_COMPONENT_SUMS}),
    100 * list_max({_COMPONENT_SUMS}) / nullif(list_sum({_COMPONENT_SUMS}), 0)
FROM usable HAVING count(*) > 0
UNION ALL
SELECT 'zero_suspects', repo_name, count(*) FILTER (e = 0 AND duration_s > 10) AS suspects, 100 * suspects / count(*)
FROM usable GROUP BY repo_name HAVING suspects > 0
UNION ALL
SELECT 'low_ebpf_coverage', 'ebpf', count(*) FILTER (measurement_src = 'ebpf') AS covered, 100 * covered / count(*)
FROM usable HAVING 2 * covered < count(*)"""
