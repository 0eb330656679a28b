"""DuckDB SQL equivalents of the views, panels and audits, as of 2026-06-29."""

from wattledger.schemas import COMPONENTS
from wattledger.sources.duckdb_sql import VALID_JOBS, VALID_READINGS, VALID_RUNS

_TOTAL_AND_MEAN = "sum(total_energy_j) AS total_j, avg(total_energy_j) AS avg_j"
_METHOD = "coalesce(measurement_src, 'unknown')"

RUN_STATUS = "CASE WHEN delta_pct >= 5 THEN 'red' WHEN delta_pct >= 0 THEN 'yellow' WHEN delta_pct < 0 THEN 'green' END"

WITH_CHANGES = f"""
WITH changes AS (
    SELECT *, current_j - prev_j AS delta_j, 100 * (current_j - prev_j) / nullif(prev_j, 0) AS delta_pct
    FROM (
        SELECT *, total_pipeline_energy_j AS current_j, lag(total_pipeline_energy_j) OVER w AS prev_j,
            lag(commit_id) OVER w AS prev_commit_id, lag(pipeline_id) OVER w AS prev_pipeline_id,
            lag(site) OVER w AS prev_site
        FROM {VALID_RUNS} WINDOW w AS (PARTITION BY repo_name, branch ORDER BY date, site, pipeline_id))
)"""

DAILY_ENERGY_BY_SITE = f"""
SELECT date::DATE AS day, site, arch, {_TOTAL_AND_MEAN}, count(*) AS job_runs, sum(duration_s) AS total_duration_s
FROM {VALID_JOBS} GROUP BY ALL"""

DAILY_ENERGY_BY_MEASUREMENT = f"""
SELECT date::DATE AS day, site, {_METHOD} AS measurement_src, sum(total_energy_j) AS total_j, count(*) AS job_runs
FROM {VALID_JOBS} GROUP BY ALL"""

TOP_JOBS_ENERGY = f"""
SELECT *, CASE WHEN row_number() OVER w <= 10 THEN row_number() OVER w END AS top_rank
FROM (
    SELECT job_name, repo_name, site, category, measurement_src, {_TOTAL_AND_MEAN},
        avg(duration_s) AS avg_duration_s, count(*) AS runs
    FROM {VALID_JOBS} GROUP BY ALL)
WINDOW w AS (ORDER BY round(total_j, 6) DESC NULLS LAST, job_name, repo_name, site, category, measurement_src)"""

DAILY_COMPONENT_ENERGY = f"""
SELECT date::DATE AS day, site, job_name, component, sum(total_energy_j) AS total_j, avg(avg_power_w) AS avg_power_w,
    count(*) AS samples
FROM {VALID_READINGS} GROUP BY ALL"""

HOURLY_INGESTION_HEALTH = """
SELECT *, 100 * ingested / nullif(ingested + rejected, 0) AS success_rate_pct,
    coalesce(hour > TIMESTAMPTZ '2026-06-22', false) AS in_last_week
FROM (
    SELECT date_trunc('hour', run_at) AS hour, sum(files_collected)::BIGINT AS files,
        sum(rows_ingested)::BIGINT AS ingested, sum(rows_rejected)::BIGINT AS rejected, sum(errors)::BIGINT AS errors
    FROM ingestion_log GROUP BY ALL)"""

MONTHLY_JOB_ENERGY = f"""
SELECT date_trunc('month', date)::DATE AS month, repo_name, project_name, category, site, job_name,
    {_METHOD} AS measurement_src, {_TOTAL_AND_MEAN},
    {", ".join(f"avg({name}_j) AS avg_{name}_j" for name in COMPONENTS)},
    avg(duration_s) AS avg_duration_s, count(*) AS runs
FROM {VALID_JOBS} GROUP BY ALL"""

RUN_COMMIT_HISTORY = f"""
SELECT r.date, r.pipeline_id, r.commit_id, r.repo_name, r.branch, r.trigger, r.total_pipeline_energy_j, r.site,
    coalesce(r.measurement_src, 'unknown') AS measurement_src, count(j.id) AS job_count,
    avg(j.duration_s) AS avg_job_duration_s, sum(j.cpu_j) AS total_cpu_j, sum(j.ram_j) AS total_ram_j,
    sum(j.gpu_j) AS total_gpu_j
FROM {VALID_RUNS} r LEFT JOIN {VALID_JOBS} j ON j.pipeline_id = r.pipeline_id GROUP BY ALL"""

COMMIT_ENERGY_DELTA = f"""{WITH_CHANGES}
SELECT pipeline_id, site, commit_id, repo_name, branch, date, current_j, prev_j, delta_j, delta_pct
FROM changes WHERE prev_j IS NOT NULL"""

JOB_STRUCTURE_EVOLUTION = f"""
SELECT date::DATE AS day, repo_name, count(DISTINCT job_name) AS distinct_jobs, count(*) AS total_runs,
    {_TOTAL_AND_MEAN}, avg(duration_s) AS avg_duration_s
FROM {VALID_JOBS} GROUP BY ALL"""

WEEKLY_ENERGY_DELTA = f"""
SELECT *, lag(total_j) OVER (ORDER BY week_start) AS prev_j, 100 * (total_j - prev_j) / nullif(prev_j, 0) AS delta_pct,
    CASE WHEN delta_pct >= 10 THEN 'red' WHEN delta_pct >= 0 THEN 'yellow' WHEN delta_pct < 0 THEN 'green' END AS status
FROM (
    SELECT date_trunc('week', date)::DATE AS week_start, sum(total_energy_j) AS total_j
    FROM {VALID_JOBS} GROUP BY ALL)"""

PUBLISH_REPORTING_VIEWS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({statement})"
    for name, statement in {
        "daily_energy_by_site": DAILY_ENERGY_BY_SITE,
        "daily_energy_by_measurement": DAILY_ENERGY_BY_MEASUREMENT,
        "top_jobs_energy": TOP_JOBS_ENERGY,
        "daily_component_energy": DAILY_COMPONENT_ENERGY,
        "hourly_ingestion_health": HOURLY_INGESTION_HEALTH,
        "monthly_job_energy": MONTHLY_JOB_ENERGY,
        "run_commit_history": RUN_COMMIT_HISTORY,
        "commit_energy_delta": COMMIT_ENERGY_DELTA,
        "job_structure_evolution": JOB_STRUCTURE_EVOLUTION,
        "weekly_energy_delta": WEEKLY_ENERGY_DELTA,
        "data_lineage": "SELECT * FROM data_lineage",
    }.items()
)

DASHBOARD_FILTER_VALUES = """
SELECT *, row_number() OVER (PARTITION BY dimension, parent_repo ORDER BY value) AS position
FROM (
    SELECT 'job_name' AS dimension, repo_name AS parent_repo, job_name AS value FROM energy_jobs
    UNION SELECT 'site', NULL, site FROM energy_jobs
    UNION SELECT 'category', NULL, category FROM energy_jobs
    UNION SELECT 'repo_name', NULL, repo_name FROM energy_jobs)
WHERE value IS NOT NULL"""

ENERGY_BY_DIMENSION = f"""
SELECT dimension, value, {_TOTAL_AND_MEAN}, count(*) AS job_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS job_share_pct
FROM (
    SELECT 'site' AS dimension, site AS value, total_energy_j FROM {VALID_JOBS} WHERE date > TIMESTAMPTZ '2026-05-30'
    UNION ALL SELECT 'arch', arch, total_energy_j FROM {VALID_JOBS} WHERE arch != ''
    UNION ALL SELECT 'measurement_src', {_METHOD}, total_energy_j FROM {VALID_JOBS})
GROUP BY dimension, value"""

RECENT_DAILY_TRENDS = f"""
SELECT 'site_total' AS series, date::DATE AS day, site AS label, arch, sum(total_energy_j) AS energy_j
FROM {VALID_JOBS} WHERE date::DATE > DATE '2026-05-30' GROUP BY ALL
UNION ALL
SELECT 'component_total', date::DATE, component, NULL, sum(total_energy_j)
FROM {VALID_READINGS} WHERE date::DATE > DATE '2026-05-30' GROUP BY ALL
UNION ALL
SELECT 'method_mean', date::DATE, {_METHOD}, NULL, avg(total_energy_j)
FROM {VALID_JOBS} WHERE date > TIMESTAMPTZ '2026-05-30' GROUP BY ALL"""

MONTHLY_CATEGORY_ENERGY = f"""
SELECT strftime(date, '%Y-%m') AS month, category, sum(total_energy_j) AS energy_j FROM {VALID_JOBS} GROUP BY ALL"""

JOB_COMPONENT_POWER = f"""
SELECT job_name,
    {", ".join(f"coalesce(avg(watts) FILTER (component = '{name}'), 0) AS {name}_w" for name in COMPONENTS)},
    coalesce(avg(watts) FILTER (component NOT IN {COMPONENTS}), 0) AS other_w
FROM (SELECT *, coalesce(avg_power_w, 0) AS watts FROM {VALID_READINGS}) GROUP BY job_name"""

TOP_REPOSITORIES = f"""
SELECT repo_name, avg(total_pipeline_energy_j) AS avg_j, count(*) AS runs,
    row_number() OVER (ORDER BY avg(total_pipeline_energy_j) DESC NULLS LAST, repo_name) AS position
FROM {VALID_RUNS} GROUP BY repo_name QUALIFY position <= 10"""

LINEAGE_QUALITY = """
SELECT *, 100 * inserted / nullif(parsed, 0) AS quality_pct,
    CASE WHEN quality_pct >= 95 THEN 'green' WHEN quality_pct >= 80 THEN 'yellow' WHEN quality_pct < 80 THEN 'red' END
        AS status
FROM (
    SELECT site, file_type, sum(rows_parsed)::BIGINT AS parsed, sum(rows_inserted)::BIGINT AS inserted,
        sum(rows_invalid)::BIGINT AS invalid
    FROM data_lineage GROUP BY ALL)"""

COMMIT_TIMELINE = f"SELECT repo_name, date, commit_id, branch, trigger, total_pipeline_energy_j FROM {VALID_RUNS}"

TOP_COMMITS_PER_REPO = f"""
SELECT repo_name,
    row_number() OVER (PARTITION BY repo_name ORDER BY energy_j DESC NULLS LAST, date, commit_id, branch, trigger)
        AS position,
    commit_id, branch, date::DATE AS run_date, trigger, energy_j, jobs
FROM (
    SELECT r.repo_name, r.commit_id, r.branch, r.date, r.trigger, r.total_pipeline_energy_j AS energy_j,
        count(j.id) AS jobs
    FROM {VALID_RUNS} r LEFT JOIN {VALID_JOBS} j ON j.pipeline_id = r.pipeline_id GROUP BY ALL)
QUALIFY position <= 20"""

RECENT_CHANGES_PER_REPO = f"""{WITH_CHANGES}
SELECT repo_name,
    row_number() OVER (PARTITION BY repo_name ORDER BY date DESC, site DESC, pipeline_id DESC) AS position,
    commit_id, branch, date, delta_j, delta_pct, {RUN_STATUS} AS status
FROM changes WHERE prev_j IS NOT NULL QUALIFY position <= 10"""

REPO_DAILY_TRENDS = f"""
SELECT repo_name, series, date::DATE AS day, label,
    CASE WHEN series = 'zero_suspects' THEN count(*) ELSE avg(x) END AS value
FROM (
    SELECT repo_name, date, 'job_energy' AS series, job_name AS label, total_energy_j AS x FROM {VALID_JOBS}
    UNION ALL SELECT repo_name, date, 'job_duration', job_name, duration_s FROM {VALID_JOBS}
    UNION ALL SELECT repo_name, date, 'component_power', component, avg_power_w FROM {VALID_READINGS}
    UNION ALL SELECT repo_name, date, 'zero_suspects', 'all', NULL FROM energy_jobs
        WHERE total_energy_j = 0 AND isfinite(duration_s) AND duration_s > 10)
WHERE date > TIMESTAMPTZ '2026-03-31' GROUP BY repo_name, series, day, label"""

REPO_TRIGGER_AND_BRANCH_ENERGY = f"""
SELECT *, row_number() OVER (PARTITION BY repo_name, dimension ORDER BY round(total_j, 6) DESC NULLS LAST, value)
    AS position
FROM (
    SELECT repo_name, 'trigger' AS dimension, coalesce(trigger, 'auto') AS value, sum(total_energy_j) AS total_j,
        count(*) AS runs
    FROM {VALID_JOBS} GROUP BY ALL
    UNION ALL SELECT repo_name, 'branch', branch, sum(total_energy_j), count(*) FROM {VALID_JOBS} GROUP BY ALL)
QUALIFY dimension = 'trigger' OR position <= 10"""

RECONCILE_ENERGY_GRAINS = f"""
WITH r AS (
    SELECT pipeline_id, site, count(*) AS n, sum(total_pipeline_energy_j) AS energy FROM {VALID_RUNS} GROUP BY ALL
), j AS (
    SELECT pipeline_id, site, count(*) AS n, sum(total_energy_j) AS energy, count(*) - count(found) AS alone
    FROM {VALID_JOBS} LEFT JOIN (SELECT DISTINCT pipeline_id, site, job_name, date, 1 AS found FROM {VALID_READINGS})
        USING (pipeline_id, site, job_name, date)
    GROUP BY ALL
), c AS (
    SELECT pipeline_id, site, count(*) AS n, sum(total_energy_j) AS energy, count(*) - count(found) AS alone
    FROM {VALID_READINGS} LEFT JOIN (SELECT DISTINCT pipeline_id, site, job_name, date, 1 AS found FROM {VALID_JOBS})
        USING (pipeline_id, site, job_name, date)
    GROUP BY ALL
)
SELECT pipeline_id, site,
    coalesce(r.n, 0) AS run_rows, coalesce(j.n, 0) AS job_rows, coalesce(c.n, 0) AS component_rows,
    r.energy AS run_j, j.energy AS jobs_j, c.energy AS components_j,
    coalesce(j.alone, 0) AS jobs_without_components, coalesce(c.alone, 0) AS components_without_job
FROM r FULL JOIN j USING (pipeline_id, site) FULL JOIN c USING (pipeline_id, site) WHERE pipeline_id != ''"""

EXPLAIN_COMMIT_REGRESSIONS = f"""{WITH_CHANGES}, regressions AS (
    SELECT * FROM changes WHERE prev_j > 0 AND delta_pct >= 5
), growth AS (
    SELECT id, job_name, round(coalesce(sum(energy), 0), 6) AS job_growth_j
    FROM (
        SELECT r.id, j.job_name, j.total_energy_j AS energy
        FROM regressions r JOIN {VALID_JOBS} j ON j.pipeline_id = r.pipeline_id AND j.site = r.site
        UNION ALL
        SELECT r.id, j.job_name, -j.total_energy_j
        FROM regressions r JOIN {VALID_JOBS} j ON j.pipeline_id = r.prev_pipeline_id AND j.site = r.prev_site)
    GROUP BY ALL
)
SELECT pipeline_id, site, repo_name, branch, commit_id, prev_commit_id, delta_pct, job_name, job_growth_j
FROM regressions LEFT JOIN growth USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY job_growth_j DESC, job_name) = 1"""

EXACT_DISTINCT_ACTIVITY = f"""
SELECT ['repo_month', 'repo', 'month', 'all'][grouping(repo_name, month) + 1] AS level, repo_name, month,
    count(*) AS row_count, count(DISTINCT nullif(pipeline_id, '')) AS distinct_runs,
    count(DISTINCT nullif(commit_id, '')) AS distinct_commits, count(DISTINCT nullif(job_name, '')) AS distinct_jobs
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM {VALID_READINGS})
GROUP BY CUBE (repo_name, month) HAVING count(*) > 0"""

AUDIT_MIRRORED_JOBS = f"""
SELECT repo_name, strftime(date, '%Y-%m') AS month, count(*) AS reported_jobs, count(*) FILTER (nth = 1) AS executions,
    count(*) FILTER (nth = 1 AND mirrored) AS mirrored_executions, sum(e) AS reported_j,
    sum(e) FILTER (nth = 1) AS distinct_j, coalesce(sum(e) FILTER (nth > 1), 0) AS surplus_j,
    coalesce(string_agg(DISTINCT site, ',' ORDER BY site) FILTER (mirrored), '') AS mirror_sites
FROM (
    SELECT *, row_number() OVER w AS nth, min(site) OVER w < max(site) OVER w AS mirrored
    FROM (SELECT *, coalesce(total_energy_j, 0) AS e FROM {VALID_JOBS})
    WINDOW w AS (PARTITION BY pipeline_id, repo_name, job_name, date, e, CASE WHEN pipeline_id = '' THEN id END))
GROUP BY ALL"""
