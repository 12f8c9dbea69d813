WITH waits AS (
    SELECT
        order_month,
        is_delivered,
        if(is_delivered, days_to_deliver, (SELECT max(_loaded_at)::DATE FROM raw_orders) - purchased_at::DATE) AS waited
    FROM fct_orders
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), risks AS (
    SELECT
        order_month,
        days,
        count(*) AS waiting_count,
        count(*) FILTER (is_delivered AND waited = days) AS delivered_count
    FROM (SELECT DISTINCT order_month, waited::INTEGER AS days FROM waits WHERE is_delivered AND waited >= 0)
    JOIN waits USING (order_month)
    WHERE waited >= days
    GROUP BY order_month, days
)
SELECT
    *,
    1 - product(1 - delivered_count / waiting_count) OVER (PARTITION BY order_month ORDER BY days) AS delivered_share
FROM risks
