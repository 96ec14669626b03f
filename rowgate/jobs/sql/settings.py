"""DuckDB SQL for the jobs in :mod:`rowgate.jobs.settings`."""

_LOG_CTE = """
log AS (
    SELECT DISTINCT assignment_id, deployment_id, set_at, var_value,
        translate(var_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS var_name
    FROM env_vars
),
process AS (
    SELECT deployment_id, var_name, var_value FROM log
    QUALIFY 1 = row_number() OVER (
        PARTITION BY deployment_id, var_name ORDER BY set_at DESC, assignment_id DESC)
)"""

_FILES_CTE = r"""
split_files AS (
    SELECT deployment_id, string_split(file_text, chr(10)) AS texts FROM env_files
),
numbered AS (
    SELECT deployment_id, generate_subscripts(texts, 1)::INTEGER AS line_no,
        regexp_replace(unnest(texts), '\r$', '') AS line
    FROM split_files
),
halves AS (
    SELECT deployment_id, line_no, regexp_extract(
        line, '(?s)^ *(?:export +)?([A-Za-z_][A-Za-z0-9_]*) *=(.*)', ['name', 'rest']) AS half
    FROM numbered
    WHERE NOT regexp_matches(line, '^ *(#|$)')
),
lines AS (
    SELECT deployment_id, line_no,
        CASE
            WHEN coalesce(half.name, '') = '' THEN NULL
            WHEN regexp_matches(half.rest, '^ *"[^"]*"') THEN split_part(half.rest, '"', 2)
            WHEN regexp_matches(half.rest, '^ *''[^'']*''') THEN split_part(half.rest, '''', 2)
            WHEN NOT regexp_matches(half.rest, '^ *["'']')
                THEN trim(split_part(half.rest, ' #', 1), ' ')
        END AS var_value,
        CASE WHEN var_value IS NOT NULL THEN lower(half.name) END AS var_name
    FROM halves
)"""

_MERGED_CTE = f"""{_LOG_CTE}, {_FILES_CTE},
file AS (
    SELECT deployment_id, var_name, arg_max(var_value, line_no) AS var_value
    FROM lines WHERE var_name IS NOT NULL GROUP BY ALL
),
merged AS (
    SELECT deployment_id, var_name,
        coalesce(p.var_value, f.var_value) AS var_value,
        CASE WHEN p.var_value IS NULL THEN 'file' ELSE 'process' END AS origin,
        CASE WHEN p.var_value <> f.var_value THEN f.var_value END AS hidden_value
    FROM process p FULL JOIN file f USING (deployment_id, var_name)
    WHERE coalesce(p.var_value, f.var_value) IS NOT NULL
)"""

_PREFIXED_SETTINGS_TEMPLATE = """,
fields AS (
    SELECT deployment_id,
        coalesce(max(var_value) FILTER (var_name = '{0}service_name'), 'default') AS service,
        max(var_value) FILTER (var_name = '{0}auth_key') AS auth,
        max(var_value) FILTER (var_name = '{0}my_api_key') AS api,
        coalesce(max(var_value) FILTER (var_name = '{0}env1'),
                 max(var_value) FILTER (var_name = '{0}env2')) AS endpoint
    FROM process GROUP BY ALL
)
SELECT deployment_id,
    concat_ws(',', CASE WHEN api IS NULL THEN 'api_key:missing' END,
                   CASE WHEN auth IS NULL THEN 'auth_key:missing' END,
                   CASE WHEN endpoint IS NULL THEN 'url:missing' END) AS errors,
    CASE WHEN errors = '' THEN service END AS service_name,
    CASE WHEN errors = '' THEN auth END AS auth_key,
    CASE WHEN errors = '' THEN api END AS api_key,
    CASE WHEN errors = '' THEN endpoint END AS url
FROM fields
"""

PROCESS_SETTINGS = f"WITH {_LOG_CTE}{_PREFIXED_SETTINGS_TEMPLATE.format('')}"

PRODUCTION_SETTINGS = (
    f"WITH {_LOG_CTE}{_PREFIXED_SETTINGS_TEMPLATE.format('production_')}"
)

FILE_LINES = f"""
WITH {_FILES_CTE}
SELECT deployment_id, line_no,
    CASE
        WHEN var_name IS NULL THEN 'junk'
        WHEN line_no < max(line_no) OVER (PARTITION BY deployment_id, var_name) THEN 'overridden'
        ELSE 'effective'
    END AS status,
    var_name, var_value
FROM lines
"""

EFFECTIVE_VARIABLES = f"WITH {_MERGED_CTE} SELECT * FROM merged"

INVALID_PERIODS = f"""
WITH {_LOG_CTE},
current_values AS (
    SELECT deployment_id, instant, var_name, var_value
    FROM (SELECT DISTINCT deployment_id, set_at AS instant FROM log) JOIN log USING (deployment_id)
    WHERE set_at <= instant
    QUALIFY 1 = row_number() OVER (
        PARTITION BY deployment_id, instant, var_name ORDER BY set_at DESC, assignment_id DESC)
),
states AS (
    SELECT deployment_id, instant, concat_ws(',',
        CASE WHEN count(var_value) FILTER (var_name = 'my_api_key') = 0 THEN 'api_key' END,
        CASE WHEN count(var_value) FILTER (var_name = 'auth_key') = 0 THEN 'auth_key' END,
        CASE WHEN count(var_value) FILTER (var_name IN ('env1', 'env2')) = 0 THEN 'url' END
    ) AS missing_fields
    FROM current_values GROUP BY deployment_id, instant
),
changes AS (
    SELECT * FROM states
    QUALIFY missing_fields IS DISTINCT FROM
        lag(missing_fields) OVER (PARTITION BY deployment_id ORDER BY instant)
)
SELECT deployment_id, instant AS invalid_from,
    lead(instant) OVER (PARTITION BY deployment_id ORDER BY instant) AS invalid_to, missing_fields
FROM changes
QUALIFY missing_fields <> ''
"""
