SELECT
    order_id,
    order_status,
    estimated_delivery_at,
    (clock::DATE - estimated_delivery_at::DATE)::INTEGER AS days_overdue
FROM (SELECT *, (SELECT max(_loaded_at) FROM raw_orders) AS clock FROM stg_orders)
WHERE delivered_at IS NULL
    AND estimated_delivery_at < clock
    AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
