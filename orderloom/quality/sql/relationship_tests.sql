WITH pointers(child_model, column_name, parent_model, id, found) AS (
    SELECT 'stg_orders', 'customer_id', 'stg_customers', customer_id,
        customer_id IN (SELECT customer_id FROM stg_customers)
    FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items', 'order_id', 'stg_orders', order_id,
        order_id IN (SELECT order_id FROM stg_orders)
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'product_id', 'stg_products', product_id,
        product_id IN (SELECT product_id FROM stg_products)
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'seller_id', 'stg_sellers', seller_id,
        seller_id IN (SELECT seller_id FROM stg_sellers)
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_payments', 'order_id', 'stg_orders', order_id,
        order_id IN (SELECT order_id FROM stg_orders)
    FROM stg_order_payments
    UNION ALL
    SELECT 'stg_order_reviews', 'order_id', 'stg_orders', order_id,
        order_id IN (SELECT order_id FROM stg_orders)
    FROM stg_order_reviews
)
SELECT
    child_model,
    column_name,
    parent_model,
    count(id) AS checked_rows,
    count(id) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT id) FILTER (NOT found) AS orphan_keys,
    orphan_rows = 0 AS passed
FROM pointers
GROUP BY child_model, column_name, parent_model
