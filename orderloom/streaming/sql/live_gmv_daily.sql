SELECT
    purchased_at::DATE::TIMESTAMP AS order_date,
    count(DISTINCT order_id) AS order_count,
    count(product_id) AS item_count,
    coalesce(fsum(price), 0) AS gmv
FROM stg_orders
LEFT JOIN stg_order_items USING (order_id)
GROUP BY order_date
