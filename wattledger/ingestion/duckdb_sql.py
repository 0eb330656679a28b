"""DuckDB SQL implementations of the ingestion queries."""

from wattledger.sources.duckdb_sql import normalize_method_sql, trim_sql

_LABEL_CELLS = "pipeline_id commit_id repo_name project_name category branch trigger job_name".split()
_NUMBER_CELLS = "duration_s cpu_j ram_j sd_j nic_j gpu_j total_energy_j avg_power_w samples total_pipeline_energy_j".split()
_CELLS = ["date", *_LABEL_CELLS, *_NUMBER_CELLS, "measurement", "measurement_source"]
_CELL_PATTERN = r'([\s\x0B\x{85}\p{Z}]*"([^"]|"")*"|[^",]*)'


def _parse_number_sql(cell: str) -> str:
    text = f"replace({cell}, ',', '.')"
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def _parse_timestamp_sql(cell: str) -> str:
    text = f"replace({cell}, '_', ' ')"
    hour_pattern = r"([01]?\d|2[0-3])"
    min_sec_pattern = r"[0-5]\d"
    return rf"""CASE WHEN {text} NOT LIKE '0000%' AND regexp_full_match(
            {text}, '\d{{4}}-\d\d-\d\d( {hour_pattern}:{min_sec_pattern}|[ T]{hour_pattern}:{min_sec_pattern}:{min_sec_pattern}(\.\d+)?)?')
        THEN try_cast({text} AS TIMESTAMP)::TIMESTAMPTZ END"""


_BOUND_CELLS = ", ".join(
    f"r.cells[len(h.names) + 1 - list_position(list_reverse(h.names), '{name}')] AS {name}"
    for name in _CELLS
)
_UNQUOTED = f"""CASE WHEN contains(c, '"') THEN replace({trim_sql("c[2:]")}[2:-2], '""', '"') ELSE c[2:] END"""

WITH_RECORDS = rf"""
WITH named AS (
    SELECT *, string_split(path, '/') AS segments, segments[-1] AS name FROM raw_files WHERE ends_with(path, '.csv')
), labelled AS (
    SELECT *,
        CASE WHEN name = 'master_energy_database.csv' THEN 'master' WHEN name = 'pipeline_summary.csv' THEN 'pipeline'
            WHEN starts_with(name, 'history_') THEN 'granularity' ELSE 'unknown' END AS file_type,
        coalesce(segments[list_position(segments, 'raw') + 1], 'unknown') AS site,
        CASE WHEN file_type = 'granularity' THEN string_split(name[9:-5], '_') END AS words
    FROM named
), files AS (
    SELECT file_id, path, file_type, site, coalesce(arch, 'x86_64') AS arch,
        CASE WHEN len(words) > 1 THEN array_to_string(words[:-2], '_') ELSE words[1] END AS job_name,
        CASE WHEN len(words) = 1 THEN 'unknown' ELSE words[-1] END AS component,
        md5(content) AS checksum, collected_at, content
    FROM labelled LEFT JOIN site_config USING (site)
), lines AS (
    SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS line
    FROM (
        SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT file_id, string_split(content, chr(10)) AS parts FROM files WHERE file_type != 'unknown')
    )
), split_lines AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        regexp_full_match(line, '{_CELL_PATTERN}(,{_CELL_PATTERN})*') AS is_sound,
        [{trim_sql(_UNQUOTED)} FOR c IN regexp_extract_all(',' || line, ',{_CELL_PATTERN}')] AS cells
    FROM lines WHERE line != ''
), headers AS (
    SELECT file_id, [replace(replace(lower(c), ' ', '_'), '-', '_') FOR c IN cells] AS names
    FROM split_lines WHERE is_header AND is_sound
), parsed AS (
    SELECT file_id, line_no, {_BOUND_CELLS}
    FROM split_lines r JOIN headers h USING (file_id) WHERE r.is_sound AND NOT r.is_header
), filled AS (
    SELECT file_id, line_no, {_parse_timestamp_sql("date")} AS date,
        {", ".join(f"coalesce({name}, '') AS {name}" for name in _LABEL_CELLS)},
        {normalize_method_sql("coalesce(measurement, measurement_source)")} AS measurement_src,
        {", ".join(f"coalesce({_parse_number_sql(name)}, 0) AS {name}" for name in _NUMBER_CELLS)}
    FROM parsed
), normalized AS (
    SELECT * REPLACE (
        coalesce(try_cast(trunc(samples) AS INTEGER), 0) AS samples,
        CASE WHEN project_name IN ('', 'null') THEN regexp_replace(repo_name, '^org_', '') ELSE project_name END
            AS project_name,
        CASE WHEN category NOT IN ('', 'null') THEN upper(category)
            WHEN contains(lower(repo_name), 'hpc') THEN 'HPC'
            WHEN regexp_matches(lower(repo_name), 'ml|ai|llm') THEN 'ML'
            WHEN contains(lower(repo_name), 'devops') THEN 'MLOPS'
            WHEN contains(lower(repo_name), 'verl') THEN 'RL' ELSE 'UNKNOWN' END AS category)
    FROM filled
), judged AS (
    SELECT n.* REPLACE (coalesce(f.job_name, n.job_name) AS job_name), file_type, site, arch, component,
        path AS source_file, collected_at AS ingested_at,
        CASE WHEN file_type = 'pipeline' THEN total_pipeline_energy_j ELSE total_energy_j END AS energy,
        CASE WHEN file_type = 'pipeline' THEN 0 ELSE duration_s END AS duration
    FROM normalized n JOIN files f USING (file_id)
), validated AS (
    SELECT *, date IS NOT NULL AND energy BETWEEN 0 AND 1000000 AND duration >= 0 AS is_valid,
        concat_ws(',',
            CASE WHEN date IS NULL THEN 'missing_date' END,
            CASE WHEN pipeline_id = '' THEN 'missing_pipeline_id' END,
            CASE WHEN energy < 0 THEN 'negative_energy' END,
            CASE WHEN duration < 0 THEN 'negative_duration' END,
            CASE WHEN energy = 0 AND duration > 10 THEN 'zero_energy_suspect' END,
            CASE WHEN energy > 1000000 THEN 'energy_outlier' END) AS validation_flags
    FROM judged
)"""


def _added(file_type: str, table: str, key_columns: str) -> str:
    join_condition = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM v.{name}" for name in key_columns.split(", ")
    )
    return f"""(
        SELECT * FROM validated v
        WHERE file_type = '{file_type}' AND NOT EXISTS (SELECT 1 FROM {table} s WHERE {join_condition})
        QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY ingested_at, source_file, line_no) = 1)"""


WITH_ADDED = f"""{WITH_RECORDS}, added AS (
    {_added("master", "energy_jobs", "pipeline_id, job_name, site, date")}
    UNION ALL {_added("granularity", "energy_granularity", "pipeline_id, job_name, component, site, date")}
    UNION ALL {_added("pipeline", "energy_runs", "pipeline_id, site")}
)"""

WITH_LAKE_RECORDS = f"""{WITH_RECORDS}, lake_records AS (
    SELECT file_id, line_no, job_name AS written_job, {_parse_timestamp_sql("left(date, 19)")} AS date,
        {normalize_method_sql("coalesce(measurement, measurement_source)")} AS measurement_src,
        CASE WHEN file_type = 'pipeline' THEN {_parse_number_sql("total_pipeline_energy_j")}
            ELSE {_parse_number_sql("total_energy_j")} END AS energy
    FROM parsed JOIN (SELECT file_id, file_type FROM files) USING (file_id)
), convertible AS (
    SELECT * EXCLUDE (content) FROM files WHERE file_id IN (SELECT file_id FROM parsed)
), newest_convertible AS (
    SELECT * FROM convertible QUALIFY row_number() OVER (PARTITION BY path ORDER BY collected_at DESC) = 1
)"""

CATALOG_RAW_FILES = (
    f"{WITH_RECORDS} SELECT * EXCLUDE (collected_at, content) FROM files"
)

PARSE_RAW_RECORDS = f"{WITH_RECORDS} SELECT * FROM parsed"

NORMALIZE_RAW_RECORDS = f"""{WITH_RECORDS}
SELECT * EXCLUDE (commit_id, branch, trigger, job_name, samples), samples FROM normalized"""

VALIDATE_RAW_RECORDS = (
    f"{WITH_RECORDS} SELECT file_id, line_no, is_valid, validation_flags FROM validated"
)

RECORD_FILE_LINEAGE = f"""{WITH_ADDED}
SELECT file_id, collected_at AS recorded_at, path AS source_file, site, file_type, checksum,
    (SELECT count(*) FROM validated r WHERE r.file_id = f.file_id) AS rows_parsed,
    (SELECT count(*) FROM added r WHERE r.file_id = f.file_id) AS rows_inserted,
    (SELECT count(*) FROM validated r WHERE r.file_id = f.file_id AND NOT is_valid) AS rows_invalid
FROM files f WHERE file_type != 'unknown'"""

REFRESH_LAKE_INCREMENTALLY = f"""{WITH_LAKE_RECORDS}, converted AS (
    SELECT * FROM convertible QUALIFY row_number() OVER (PARTITION BY path, checksum ORDER BY collected_at) = 1
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY path) AS conversions FROM converted
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY collected_at DESC) = 1
)
SELECT path AS source_file, conversions, collected_at AS converted_at, checksum, count(*) AS row_count,
    count(DISTINCT date_trunc('month', date)) AS months, sum(energy) AS energy_j
FROM newest JOIN lake_records USING (file_id) GROUP BY ALL"""

KEEP_EXTRA_LAKE_COLUMNS = f"""{WITH_LAKE_RECORDS}, extra_headers AS (
    SELECT file_id, column_name, max(place) AS place
    FROM (SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM headers)
    WHERE column_name NOT IN {("", "date", *_LABEL_CELLS, *_NUMBER_CELLS)} GROUP BY ALL
), extra_cells AS (
    SELECT file_type, site, path, column_name, date, cells[place] AS cell
    FROM newest_convertible JOIN lake_records USING (file_id) JOIN split_lines USING (file_id, line_no)
        JOIN extra_headers USING (file_id)
)
SELECT file_type, site, column_name, count(DISTINCT path) AS files, count(*) AS row_count,
    count(*) FILTER (cell != '') AS filled_rows, count(DISTINCT cell) FILTER (cell != '') AS distinct_values,
    min(date) FILTER (cell != '') AS first_date, max(date) FILTER (cell != '') AS last_date
FROM extra_cells WHERE cell IS NOT NULL GROUP BY ALL"""

REPAIR_STORED_TABLES = """
SELECT 'energy_jobs' AS table_name, id, coalesce(nullif(measurement_src, ''), 'unknown') AS measurement_src,
    coalesce(nullif(arch, ''), 'x86_64') AS arch, coalesce(nullif(category, ''), 'UNKNOWN') AS category, is_valid
FROM energy_jobs j WHERE '' IN (coalesce(j.measurement_src, ''), coalesce(j.arch, ''), coalesce(j.category, ''))
UNION ALL
SELECT 'energy_granularity', id, 'unknown', arch, category, is_valid
FROM energy_granularity WHERE coalesce(measurement_src, '') = ''
UNION ALL
SELECT 'energy_runs', id, coalesce(nullif(measurement_src, ''), 'unknown'), arch, category,
    CASE WHEN is_valid AND total_pipeline_energy_j = 0 THEN false ELSE is_valid END
FROM energy_runs WHERE coalesce(measurement_src, '') = '' OR (is_valid AND total_pipeline_energy_j = 0)"""

SEED_LINEAGE = """
SELECT run_at AS recorded_at, 'ingestion_log_seed' AS source_file, 'all_sites' AS site, 'master' AS file_type,
    rows_ingested + rows_rejected AS rows_parsed, rows_ingested AS rows_inserted, rows_rejected AS rows_invalid,
    'seeded from ingestion_log' AS notes
FROM ingestion_log l
WHERE run_at > TIMESTAMPTZ '2026-06-22' AND NOT EXISTS (
    SELECT 1 FROM data_lineage d WHERE d.recorded_at = l.run_at AND d.source_file = 'ingestion_log_seed')
QUALIFY row_number() OVER (PARTITION BY run_at ORDER BY id) = 1"""
