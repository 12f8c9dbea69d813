WITH calendar AS (
    SELECT unnest(generate_series(
        min(purchased_at)::DATE, max(purchased_at)::DATE, INTERVAL 1 DAY
    ))::DATE AS report_date
    FROM stg_orders
), live AS (
    SELECT * FROM stg_orders
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
        AND (order_status IS DISTINCT FROM 'delivered' OR delivered_at IS NOT NULL)
)
SELECT
    report_date,
    count(order_id) AS open_orders,
    count(order_id) FILTER (estimated_delivery_at::DATE <= report_date) AS overdue_orders
FROM calendar
LEFT JOIN live
    ON purchased_at::DATE <= report_date
    AND coalesce(delivered_at::DATE, 'infinity'::DATE) > report_date
GROUP BY report_date
