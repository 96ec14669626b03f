"""DuckDB SQL for the jobs that read the ``outlets`` and ``food_rows`` tables."""

_LABEL = "[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
_LOCAL_PART_ATOM = "[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+"
_NUMERIC = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

NORMALIZED_EMAILS = rf"""
WITH sent AS (
    SELECT outlet_id, 'owner.email' AS email_path, owner_contact.email AS text FROM outlets
    UNION ALL
    SELECT outlet_id, 'employees.' || (generate_subscripts(employees, 1) - 1) || '.email',
        unnest(employees).email
    FROM outlets
)
SELECT outlet_id, email_path,
    regexp_full_match(text, '{_LOCAL_PART_ATOM}(\.{_LOCAL_PART_ATOM})*@{_LABEL}(\.{_LABEL})+') AS is_valid,
    CASE WHEN is_valid
        THEN split_part(text, '@', 1) || '@' || lower(split_part(text, '@', 2)) END AS email
FROM sent
WHERE text IS NOT NULL
"""

NORMALIZED_WEBSITES = rf"""
WITH split AS (
    SELECT outlet_id, website AS text, regexp_extract(
        website,
        '^([A-Za-z]+)://({_LABEL}(?:\.{_LABEL})*)(?::([0-9]+))?([/?#][^\s\v\x85\pZ]*)?$',
        ['scheme', 'host', 'port', 'rest']) AS url
    FROM outlets
),
parts AS (
    SELECT outlet_id, text, lower(url.scheme || '://' || url.host) AS origin,
        try_cast(url.port AS DOUBLE) AS port, coalesce(url.rest, '') AS rest,
        CASE lower(url.scheme) WHEN 'http' THEN 80 WHEN 'https' THEN 443 END AS default_port
    FROM split
)
SELECT outlet_id,
    CASE WHEN text IS NULL THEN 'missing' WHEN default_port IS NULL OR port > 65535 THEN 'url' END
        AS code,
    CASE WHEN code IS NULL THEN concat(
        origin, CASE WHEN port <> default_port THEN ':' || port::INTEGER END,
        CASE WHEN NOT starts_with(rest, '/') THEN '/' END, rest) END AS website
FROM parts
"""

ASSEMBLED_MENUS = f"""
WITH foods AS (
    SELECT DISTINCT *, try_cast(price AS DOUBLE) AS amount, coalesce(
        food_name IS NOT NULL AND regexp_full_match(price, '{_NUMERIC}') AND isfinite(amount)
        AND len(ingredients) IS NOT DISTINCT FROM list_count(ingredients), false) AS is_valid
    FROM food_rows
)
SELECT outlet_id, outlet_name AS name, outlet_location AS location,
    coalesce(
        list({{name: food_name, price: amount, ingredients: ingredients}}
             ORDER BY line_no NULLS LAST, food_id) FILTER (is_valid),
        []) AS foods,
    count(*) FILTER (NOT is_valid) AS rejected_foods
FROM outlets LEFT JOIN foods USING (outlet_id)
WHERE outlet_name IS NOT NULL AND outlet_location IS NOT NULL
GROUP BY outlet_id, outlet_name, outlet_location
"""
