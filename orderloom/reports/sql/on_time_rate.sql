SELECT
    order_month,
    count(*) FILTER (is_delivered) AS delivered_count,
    count(*) FILTER (is_delivered AND is_on_time) AS on_time_count,
    count(*) FILTER (
        is_delivered AND (delivered_at IS NULL OR estimated_delivery_at IS NULL)
    ) AS undated_count,
    on_time_count / nullif(delivered_count, 0) AS on_time_rate
FROM fct_orders
GROUP BY order_month
