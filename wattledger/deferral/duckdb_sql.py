"""DuckDB SQL equivalents of the deferral queries."""

from wattledger.sources.duckdb_sql import USABLE_JOBS_CTE

_STATE_COLUMNS = "site, category, hour_bin, load_bin, lag1_bin"
_SAVINGS_AGGREGATES = """sum(e) AS baseline_j, sum(abs(reward)) AS cost_j,
    100 * (baseline_j - cost_j) / (baseline_j + 1e-9) AS savings_pct"""


def _bin_sql(column: str, num_bins: int) -> str:
    positions = [f"{k} * (count(*) - 1) // {num_bins} + 1" for k in range(1, num_bins)]
    edges = [
        f"(SELECT list_sort(list({column}))[{position}] FROM lagged)"
        for position in positions
    ]
    return " + ".join(f"({edge} < {column})::INTEGER" for edge in edges)


_WITH_REWARDS = f"""{USABLE_JOBS_CTE}, lagged AS (
    SELECT *, lag(e, 1, 0) OVER (PARTITION BY job_name ORDER BY date, site, pipeline_id) AS previous FROM usable
), states AS (
    SELECT id, site, coalesce(nullif(category, ''), 'UNKNOWN') AS category, hour(date) // 6 AS hour_bin,
        {_bin_sql("watts", 3)} AS load_bin, {_bin_sql("previous", 3)} AS lag1_bin, {_bin_sql("e", 4)} AS energy_bin,
        hour(date) AS hour, e, unnest([0, 1, 2]) AS action
    FROM lagged
), rewards AS (
    SELECT *, 'off_peak' AS reward_model, CASE WHEN action = 0 THEN -e
        WHEN (hour + action) % 24 NOT BETWEEN 6 AND 21 THEN 2 - e * (1 - 0.2 * action) ELSE 0.5 - e END AS reward
    FROM states
    UNION ALL
    SELECT *, 'flat', CASE WHEN action = 0 THEN -e ELSE 0.5 - e * (1 - 0.15 * action) END FROM states
), means AS (
    SELECT reward_model, {_STATE_COLUMNS}, action, count(*) AS jobs, avg(reward) AS mean_reward,
        max(avg(reward)) OVER (PARTITION BY reward_model, {_STATE_COLUMNS}) AS best_reward
    FROM rewards GROUP BY reward_model, {_STATE_COLUMNS}, action
), choices AS (
    SELECT *, action = min(action) FILTER (mean_reward >= best_reward - 1e-6) OVER (PARTITION BY reward_model, {_STATE_COLUMNS})
        AS is_best
    FROM means
), greedy AS (
    SELECT rewards.* FROM rewards JOIN choices USING (reward_model, {_STATE_COLUMNS}, action) WHERE is_best
)"""

DEFERRAL_STATES_AND_REWARDS = f"""{_WITH_REWARDS}
SELECT id, {_STATE_COLUMNS}, energy_bin,
    {", ".join(f"max(reward) FILTER (action = {action}) AS reward_{action}" for action in range(3))}
FROM rewards WHERE reward_model = 'off_peak' GROUP BY ALL"""

DEFERRAL_ACTION_VALUES = f"""{_WITH_REWARDS}
SELECT {_STATE_COLUMNS}, action, jobs, mean_reward,
    mean_reward + 19 * sum(jobs * best_reward) OVER () / sum(jobs) OVER () AS q_value, is_best
FROM choices WHERE reward_model = 'off_peak'"""

DEFERRAL_POLICY_GRID = f"""{_WITH_REWARDS}, grid AS (
    SELECT *, unnest(range(4)) AS hour_bin
    FROM (SELECT site, unnest((SELECT list(DISTINCT category) FROM states)) AS category FROM states GROUP BY site)
)
SELECT site, category, hour_bin, coalesce(max(action) FILTER (load_bin = 0), 0) AS action_low,
    coalesce(max(action) FILTER (load_bin = 1), 0) AS action_mid,
    coalesce(max(action) FILTER (load_bin = 2), 0) AS action_high
FROM grid LEFT JOIN (SELECT * FROM choices WHERE reward_model = 'off_peak' AND is_best AND lag1_bin = 1)
    USING (site, category, hour_bin)
GROUP BY ALL"""

DEFERRAL_SAVINGS_BY_SITE = f"""{_WITH_REWARDS}
SELECT CASE WHEN site IS NULL THEN 'all' ELSE 'site' END AS scope, site, {_SAVINGS_AGGREGATES},
    count(*) FILTER (action = 0) AS run_now, count(*) FILTER (action = 1) AS defer_1h,
    count(*) FILTER (action = 2) AS defer_2h
FROM greedy WHERE reward_model = 'off_peak' GROUP BY ROLLUP (site) HAVING count(*) > 0"""

COMPARE_DEFERRAL_POLICIES = f"""{_WITH_REWARDS}, compared AS (
    SELECT *, max(savings_pct) OVER (PARTITION BY reward_model) AS most
    FROM (
        SELECT reward_model, nth, {_SAVINGS_AGGREGATES}
        FROM (
            SELECT reward_model, action + 1 AS nth, e, reward FROM rewards
            UNION ALL SELECT reward_model, 4, e, reward FROM greedy)
        GROUP BY reward_model, nth)
)
SELECT reward_model, ['run_now', 'defer_1h', 'defer_2h', 'greedy'][nth] AS policy, baseline_j, cost_j, savings_pct,
    nth = min(nth) FILTER (savings_pct >= most - 1e-6) OVER (PARTITION BY reward_model) AS saves_most
FROM compared"""
