SELECT
    suite,
    check_name,
    column_name,
    raw_value,
    count(*) AS row_count,
    min(_loaded_at) AS first_loaded_at,
    max(_loaded_at) AS last_loaded_at
FROM raw_check_values
WHERE faulted AND check_name IN ('in_set', 'between', 'length')
GROUP BY ALL
