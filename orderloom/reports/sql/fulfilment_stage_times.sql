WITH durations AS (
    SELECT order_month, stage, (epoch_us(ended) - epoch_us(started)) // 1000000 AS duration
    FROM fct_orders, LATERAL (
        VALUES
            ('approval', purchased_at, approved_at),
            ('handling', approved_at, shipped_at),
            ('transit', shipped_at, delivered_at)
    ) AS spans(stage, started, ended)
    WHERE ended >= started
)
SELECT
    order_month,
    stage,
    count(*) AS order_count,
    list_sort(list(duration))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM durations
GROUP BY order_month, stage
