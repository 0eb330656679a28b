"""DuckDB SQL equivalents of the results returned by the end-to-end jobs."""

from wattledger.cleaning.duckdb_sql import CLEANING_FUNNEL, WITH_CLEAN
from wattledger.features.duckdb_sql import (
    CODE_COLUMNS,
    CONTEXT_COLUMNS,
    HISTORY_COLUMNS,
    RATIO_COLUMNS,
    features_sql,
)
from wattledger.reporting import duckdb_sql as reporting
from wattledger.sources.duckdb_sql import VALID_JOBS

REFRESH_OVERVIEW_DASHBOARD = f"""
WITH recent AS (
    SELECT total_energy_j AS e FROM {VALID_JOBS} WHERE date > TIMESTAMPTZ '2026-05-30'
), cycles AS (
    SELECT sum(rows_ingested) AS ingested, sum(rows_rejected) AS rejected
    FROM ingestion_log WHERE run_at > TIMESTAMPTZ '2026-06-28'
)
SELECT metric, value, CASE WHEN value >= upper_edge THEN if(metric LIKE '%pct', 'green', 'red')
    WHEN value >= lower_edge THEN 'yellow'
    WHEN value < lower_edge THEN if(metric LIKE '%pct', 'red', 'green') END AS status
FROM (
    SELECT 'total_j' AS metric, sum(e) AS value, 10000 AS lower_edge, 50000 AS upper_edge FROM recent
    UNION ALL SELECT 'avg_j', avg(e), 100, 500 FROM recent
    UNION ALL SELECT 'job_count', count(*), NULL, NULL FROM recent
    UNION ALL SELECT 'co2_g', sum(e) * 0.000233, 5, 20 FROM recent
    UNION ALL SELECT 'ebpf_pct', avg(if(measurement_src = 'ebpf', 100, 0)), 30, 60 FROM {VALID_JOBS}
    UNION ALL SELECT 'ingested', ingested, NULL, NULL FROM cycles
    UNION ALL SELECT 'rejected', rejected, NULL, NULL FROM cycles
    UNION ALL SELECT 'success_pct', 100 * ingested / nullif(ingested + rejected, 0), 80, 99 FROM cycles)"""

REFRESH_REPO_DASHBOARDS = " UNION ALL ".join(
    f"SELECT repo_name, '{panel}' AS panel, count(*) AS row_count FROM ({statement}) GROUP BY repo_name"
    for panel, statement in {
        "commit_timeline": reporting.COMMIT_TIMELINE,
        "job_structure_evolution": reporting.JOB_STRUCTURE_EVOLUTION,
        "top_commits_per_repo": reporting.TOP_COMMITS_PER_REPO,
        "recent_changes_per_repo": reporting.RECENT_CHANGES_PER_REPO,
        "repo_daily_trends": reporting.REPO_DAILY_TRENDS,
        "repo_trigger_and_branch_energy": reporting.REPO_TRIGGER_AND_BRANCH_ENERGY,
    }.items()
)

CURATE_JOB_FEATURES = f"""{WITH_CLEAN}
SELECT record_id, date, pipeline_id, repo_name, category, job_name, site,
    duration_s, cpu_j, ram_j, sd_j, nic_j, gpu_j, total_energy_j,
    {RATIO_COLUMNS}, {HISTORY_COLUMNS}, {CONTEXT_COLUMNS}, {CODE_COLUMNS}, year(date) AS year, month(date) AS month_num
FROM {features_sql("clean", ranked="round(total_energy_j, 9)")}"""

RUN_ENERGY_ANALYSIS = CLEANING_FUNNEL
