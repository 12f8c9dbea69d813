SELECT
    seller_id,
    count(*) AS item_count,
    count(DISTINCT order_id) AS total_orders,
    coalesce(fsum(price), 0) AS total_revenue
FROM stg_order_items
WHERE seller_id IS NOT NULL
GROUP BY seller_id
