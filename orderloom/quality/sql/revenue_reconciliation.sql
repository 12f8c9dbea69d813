WITH lines AS (
    SELECT
        seller_id,
        price,
        order_id IN (SELECT order_id FROM stg_orders) AS known_order,
        (SELECT count(*) FROM stg_order_reviews WHERE order_id = i.order_id) AS reviews
    FROM stg_order_items i
)
SELECT
    seller_id,
    coalesce(fsum(price), 0) AS staged_revenue,
    coalesce(fsum(price) FILTER (known_order), 0) AS order_mart_revenue,
    coalesce(any_value(total_revenue), 0) AS seller_mart_revenue,
    count(total_orders) > 0 AS known_seller,
    count(*) FILTER (NOT known_order) AS orphan_lines,
    count(*) FILTER (reviews >= 2) AS multiplied_lines
FROM lines
LEFT JOIN dim_sellers USING (seller_id)
GROUP BY seller_id
