SELECT
    TIMESTAMP '2024-11-29' AS order_date,
    count(*) AS order_count,
    coalesce(fsum(total_paid), 0) AS total_paid,
    coalesce(fsum(items_revenue), 0) AS gmv
FROM fct_orders
WHERE purchased_at::DATE = DATE '2024-11-29'
