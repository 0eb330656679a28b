"""DuckDB SQL versions of the statistical queries."""

from itertools import combinations

from wattledger.schemas import JOB_MEASURES
from wattledger.sources.duckdb_sql import VALID_RUNS, USABLE_JOBS_CTE, unpivot_sql

_PERIODS_CTE = f"""{USABLE_JOBS_CTE}, periods AS (
    SELECT *, row_number() OVER (ORDER BY date, site, pipeline_id, job_name) <= 4 * count(*) OVER () // 5 AS is_old
    FROM usable
)"""

DISTRIBUTION_SHAPE = f"""{USABLE_JOBS_CTE}
SELECT measure, count(*) AS n, skewness(x) AS skewness, kurtosis(x) AS kurtosis,
    CASE WHEN abs(skewness(x)) < 0.5 THEN 'symmetric' WHEN abs(skewness(x)) < 1 THEN 'slight'
        WHEN abs(skewness(x)) >= 1 THEN 'strong asymmetry' END AS shape
FROM {unpivot_sql("usable")} GROUP BY measure HAVING min(x) < max(x)"""

ENERGY_HISTOGRAMS = f"""{USABLE_JOBS_CTE}, points AS (
    SELECT measure AS series, x, 30 AS bins, 99 AS cap FROM {unpivot_sql("usable")}
    UNION ALL SELECT measurement_src, e, 30, 95 FROM usable WHERE measurement_src IN ('process', 'ebpf')
    UNION ALL SELECT 'june_power', watts, 30, 95 FROM usable WHERE strftime(date, '%Y-%m') = '2026-06'
    UNION ALL SELECT 'run_energy', coalesce(total_pipeline_energy_j, 0), 20, 99 FROM {VALID_RUNS}
), limits AS (
    SELECT series, bins, count(*) AS n, min(x) AS low,
        CASE cap WHEN 99 THEN quantile_cont(x, 0.99::DOUBLE) ELSE quantile_cont(x, 0.95::DOUBLE) END AS high
    FROM points GROUP BY series, bins, cap HAVING low < high
), counts AS (
    SELECT series, least(floor((least(x, high) - low) * bins / (high - low)), bins - 1) AS bin, count(*) AS filled
    FROM points JOIN limits USING (series, bins) GROUP BY ALL
)
SELECT series, g.bin, low + g.bin * width AS lower_edge, low + (g.bin + 1) * width AS upper_edge,
    coalesce(filled, 0) AS row_count, row_count / n / width AS density
FROM (SELECT *, (high - low) / bins AS width, unnest(range(bins)) AS bin FROM limits) g
LEFT JOIN counts USING (series, bin)"""

BOX_STATS = f"""{USABLE_JOBS_CTE}, points AS (
    SELECT 'measure' AS plot, measure AS label, x FROM {unpivot_sql("usable")}
    UNION ALL SELECT 'method_energy', measurement_src, e FROM usable WHERE measurement_src IN ('process', 'ebpf')
    UNION ALL SELECT 'method_power', measurement_src, watts FROM usable WHERE measurement_src IN ('process', 'ebpf')
    UNION ALL SELECT 'category_energy', category, least(e, quantile_cont(e, 0.99::DOUBLE) OVER ()) FROM usable
), fenced AS (
    SELECT *, quantile_cont(x, 0.25) OVER w AS q1, median(x) OVER w AS median, quantile_cont(x, 0.75) OVER w AS q3,
        x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM points WINDOW w AS (PARTITION BY plot, label)
)
SELECT plot, label, count(*) AS n, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL"""

CORRELATION_MATRIX = USABLE_JOBS_CTE + " UNION ALL ".join(
    f"""SELECT '{measure_a}' AS measure_a, '{measure_b}' AS measure_b, count(*) AS n,
        CASE WHEN min({measure_a}) < max({measure_a}) AND min({measure_b}) < max({measure_b}) THEN corr({measure_a}, {measure_b}) END
            AS correlation
    FROM usable""" for measure_b, measure_a in combinations(JOB_MEASURES, 2)
)

ENERGY_DURATION_POINTS = f"""{USABLE_JOBS_CTE}
SELECT id, category, least(duration_s, quantile_cont(duration_s, 0.95::DOUBLE) OVER w) AS capped_duration_s,
    least(e, quantile_cont(e, 0.95::DOUBLE) OVER w) AS capped_energy_j
FROM usable WINDOW w AS (PARTITION BY category)"""

CHRONOLOGICAL_SPLIT = f"""{_PERIODS_CTE}
SELECT id, date, CASE WHEN is_old THEN 'reference' ELSE 'current' END AS period FROM periods"""

ENERGY_DRIFT_TEST = f"""{_PERIODS_CTE}, shares AS (
    SELECT measure, count(*) FILTER (is_old) OVER whole AS n_reference,
        count(*) FILTER (NOT is_old) OVER whole AS n_current,
        count(*) FILTER (is_old) OVER up_to / n_reference - count(*) FILTER (NOT is_old) OVER up_to / n_current AS gap
    FROM {unpivot_sql("periods")} WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY x)
), distances AS (
    SELECT measure, n_reference, n_current, max(abs(gap)) AS ks_stat,
        ks_stat * sqrt(n_reference * n_current / (n_reference + n_current)) AS scaled
    FROM shares WHERE n_reference > 0 AND n_current > 0 GROUP BY measure, n_reference, n_current
)
SELECT *, p_value < 0.05 AS drifted
FROM (
    SELECT * EXCLUDE (scaled), CASE WHEN scaled < 0.2 THEN 1
        ELSE 2 * list_sum([pow(-1, j - 1) * exp(-2 * j * j * scaled * scaled) FOR j IN range(1, 101)]) END AS p_value
    FROM distances)"""
