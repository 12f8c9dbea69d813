WITH states AS (
    SELECT
        customer_state,
        count(*) AS order_count,
        count(*) FILTER (NOT is_delivered) AS overdue_count,
        coalesce(list_sort(list(days_vs_estimate) FILTER (is_delivered)), []) AS delays
    FROM fct_orders
    LEFT JOIN dim_customers USING (customer_id)
    WHERE CASE WHEN is_delivered THEN days_vs_estimate IS NOT NULL ELSE
        delivered_at IS NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
        AND estimated_delivery_at < (SELECT max(_loaded_at) FROM raw_orders)
    END
    GROUP BY customer_state
), covering AS (
    SELECT *, delays[(order_count * 95 + 99) // 100] AS covered FROM states
)
SELECT
    customer_state,
    order_count,
    overdue_count,
    list_avg(delays) AS avg_days_vs_estimate,
    covered + 1 AS promise_shift_days,
    len([delay FOR delay IN delays IF covered IS NULL OR delay <= covered]) / order_count AS kept_share
FROM covering
