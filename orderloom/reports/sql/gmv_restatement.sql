WITH old_orders AS (
    SELECT DISTINCT ON (order_id) order_id, as_time(order_purchase_timestamp) AS purchased_at
    FROM raw_orders
    WHERE order_id IS NOT NULL AND _loaded_at < TIMESTAMP '2024-12-01'
    ORDER BY _loaded_at DESC, customer_id DESC, order_status DESC, purchased_at DESC
), old_lines AS (
    SELECT DISTINCT ON (order_id, line_no)
        order_id, as_whole_number(order_item_id) AS line_no, as_number(price) AS amount
    FROM raw_order_items
    WHERE product_id IS NOT NULL AND _loaded_at < TIMESTAMP '2024-12-01'
    ORDER BY
        _loaded_at DESC, product_id DESC, seller_id DESC, as_time(shipping_limit_date) DESC,
        amount DESC
), sides AS (
    SELECT
        order_id,
        date_trunc('month', purchased_at)::TIMESTAMP AS order_month,
        coalesce(fsum(amount), 0) AS was
    FROM old_orders LEFT JOIN old_lines USING (order_id)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT order_id, order_month, items_revenue AS is_now FROM fct_orders
)
SELECT
    order_month,
    count(was) AS orders_then,
    count(is_now) AS orders_now,
    coalesce(fsum(was), 0) AS gmv_then,
    coalesce(fsum(is_now), 0) AS gmv_now,
    count(*) FILTER (abs(was - is_now) > 0.005) AS restated_orders
FROM (SELECT order_id, order_month, max(was) AS was, max(is_now) AS is_now FROM sides GROUP BY ALL)
GROUP BY order_month
