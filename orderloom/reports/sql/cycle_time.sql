SELECT
    order_month,
    count(*) AS order_count,
    avg(days_to_deliver) AS avg_days,
    list_sort(list(days_to_deliver))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(days_to_deliver))[(9 * count(*) + 9) // 10] AS p90_days,
    max(days_to_deliver) AS max_days
FROM fct_orders
WHERE is_delivered AND days_to_deliver IS NOT NULL
GROUP BY order_month
