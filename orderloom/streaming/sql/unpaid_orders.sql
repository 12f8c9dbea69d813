SELECT order_id, min(o._loaded_at) AS first_seen_at, min(p._loaded_at) AS first_payment_at
FROM raw_orders o
LEFT JOIN raw_order_payments p USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING (first_payment_at <= first_seen_at + INTERVAL 72 HOUR) IS NOT TRUE
    AND first_seen_at + INTERVAL 72 HOUR < greatest(
        (SELECT max(_loaded_at) FROM raw_orders), (SELECT max(_loaded_at) FROM raw_order_payments)
    )
