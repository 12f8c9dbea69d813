SELECT order_id, rule_name, order_status, gap // 1000000 AS gap_seconds
FROM stg_orders, LATERAL (
    VALUES
        ('approved_before_purchase', approved_at < purchased_at,
            epoch_us(purchased_at) - epoch_us(approved_at)),
        ('shipped_before_approval', shipped_at < approved_at,
            epoch_us(approved_at) - epoch_us(shipped_at)),
        ('delivered_before_shipping', delivered_at < shipped_at,
            epoch_us(shipped_at) - epoch_us(delivered_at)),
        ('delivered_without_date', order_status = 'delivered' AND delivered_at IS NULL, NULL),
        ('date_without_delivered',
            order_status IS DISTINCT FROM 'delivered' AND delivered_at IS NOT NULL, NULL)
) AS rules(rule_name, broken, gap)
WHERE broken
