WITH shipments AS (
    SELECT seller_id, order_id, min(shipping_limit_at) AS deadline
    FROM stg_order_items
    GROUP BY seller_id, order_id
)
SELECT
    seller_id,
    count(*) AS shipment_count,
    count(*) FILTER (shipped_at > deadline) AS missed_count,
    missed_count / shipment_count AS missed_rate,
    count(*) FILTER (
        shipped_at > deadline AND delivered_at > estimated_delivery_at
    ) AS missed_and_late_count
FROM shipments
JOIN stg_orders USING (order_id)
WHERE seller_id IS NOT NULL AND deadline IS NOT NULL AND shipped_at IS NOT NULL
GROUP BY seller_id
