WITH required AS (
    SELECT table_name, column_name, key_value FROM source_keys
    UNION ALL SELECT 'raw_orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_status', order_status FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'seller_id', seller_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', 'order_id', order_id FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', 'review_id', review_id FROM raw_order_reviews
), tests AS (
    SELECT table_name, column_name, 'not_null' AS test_name, count(*) - count(key_value) AS failures
    FROM required
    GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, column_name, 'unique', count(*) FILTER (copies > 1)
    FROM (
        SELECT table_name, column_name, key_value, count(key_value) AS copies
        FROM source_keys
        GROUP BY ALL
    )
    GROUP BY table_name, column_name
)
SELECT *, failures = 0 AS passed FROM tests
