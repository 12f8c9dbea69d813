SELECT
    _loaded_at::DATE AS load_date,
    check_name,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (faulted) AS unexpected_count,
    unexpected_count = 0 AS success
FROM raw_check_values
WHERE suite = 'order_payments_suite' AND check_name <> 'row_count'
GROUP BY load_date, check_name, column_name
