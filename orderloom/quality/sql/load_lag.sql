WITH arrivals AS (
    SELECT 'raw_orders' AS table_name, order_id, min(_loaded_at) AS first_loaded_at
    FROM raw_orders
    GROUP BY order_id
    UNION ALL
    SELECT 'raw_order_items', order_id, min(_loaded_at)
    FROM raw_order_items
    WHERE product_id IS NOT NULL
    GROUP BY order_id, as_whole_number(order_item_id)
    UNION ALL
    SELECT 'raw_order_payments', order_id, min(_loaded_at)
    FROM raw_order_payments
    GROUP BY order_id, as_whole_number(payment_sequential)
), lags AS (
    SELECT table_name, order_month, list_sort(list((first_loaded_at::DATE - purchased_at::DATE)::INTEGER)) AS days
    FROM arrivals
    JOIN fct_orders USING (order_id)
    WHERE purchased_at IS NOT NULL
    GROUP BY table_name, order_month
)
SELECT
    table_name,
    order_month,
    len(days) AS row_count,
    days[(len(days) * 50 + 99) // 100] AS median_days,
    days[(len(days) * 95 + 99) // 100] AS p95_days,
    days[(len(days) * 99 + 99) // 100] AS p99_days,
    days[-1] AS max_days
FROM lags
