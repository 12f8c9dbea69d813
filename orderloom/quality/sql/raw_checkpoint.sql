SELECT
    suite,
    check_name,
    column_name,
    count(*) AS table_rows,
    CASE WHEN check_name <> 'row_count' THEN count(*) FILTER (faulted) END AS unexpected_count,
    coalesce(unexpected_count = 0, table_rows BETWEEN fewest AND most) AS success
FROM raw_check_values
JOIN row_count_bounds USING (suite)
GROUP BY suite, check_name, column_name, fewest, most
