SELECT
    landing_date,
    table_name,
    count(DISTINCT (file_name, landed_at)) FILTER (file_name IS NOT NULL) AS file_count,
    coalesce(sum(strlen(record_text) + 1), 0)::BIGINT AS size_bytes,
    size_bytes / 1048576 AS size_mb,
    file_count > 0 AS present
FROM (
    SELECT landing_date, unnest((SELECT list(table_name) FROM expected_tables)) AS table_name
    FROM (SELECT DISTINCT landed_at::DATE AS landing_date FROM landing_records)
)
LEFT JOIN (SELECT *, landed_at::DATE AS landing_date FROM landing_records)
    USING (landing_date, table_name)
GROUP BY landing_date, table_name
