SELECT
    product_category_name,
    count(DISTINCT product_id) AS product_count,
    count(order_id) AS item_count,
    coalesce(fsum(price), 0) AS revenue
FROM stg_products
LEFT JOIN category_translations USING (product_category_name)
LEFT JOIN stg_order_items USING (product_id)
WHERE product_category_name IS NOT NULL AND english_name IS NULL
GROUP BY product_category_name
