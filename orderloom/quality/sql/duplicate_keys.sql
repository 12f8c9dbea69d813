SELECT
    table_name,
    key_value,
    count(*) AS row_count,
    count(DISTINCT _loaded_at) AS load_count,
    count(DISTINCT version) AS version_count,
    count(DISTINCT version) FILTER (_loaded_at = latest) > 1 AS ambiguous
FROM (
    SELECT *, max(_loaded_at) OVER (PARTITION BY table_name, key_value) AS latest FROM source_keys
)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
