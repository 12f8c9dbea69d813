WITH keyed(model, complete, id, number, _loaded_at) AS (
    SELECT 'stg_orders', order_id IS NOT NULL, order_id, NULL, _loaded_at FROM raw_orders
    UNION ALL
    SELECT 'stg_order_items', order_id || product_id IS NOT NULL, order_id,
        as_whole_number(order_item_id), _loaded_at
    FROM raw_order_items
    UNION ALL
    SELECT 'stg_order_payments', order_id IS NOT NULL, order_id,
        as_whole_number(payment_sequential), _loaded_at
    FROM raw_order_payments
    UNION ALL
    SELECT 'stg_order_reviews', review_id || order_id IS NOT NULL, review_id, NULL, _loaded_at
    FROM raw_order_reviews
    UNION ALL
    SELECT 'stg_customers', customer_id IS NOT NULL, customer_id, NULL, _loaded_at FROM raw_customers
    UNION ALL
    SELECT 'stg_sellers', seller_id IS NOT NULL, seller_id, NULL, _loaded_at FROM raw_sellers
    UNION ALL
    SELECT 'stg_products', product_id IS NOT NULL, product_id, NULL, _loaded_at FROM raw_products
), placed AS (
    SELECT model, complete, rank() OVER newest AS load_rank, row_number() OVER newest AS row_rank
    FROM keyed
    WINDOW newest AS (PARTITION BY model, complete, id, number ORDER BY _loaded_at DESC)
)
SELECT
    model,
    count(*) AS raw_rows,
    count(*) FILTER (NOT complete) AS dropped_rows,
    count(*) FILTER (complete AND load_rank > 1) AS superseded_rows,
    count(*) FILTER (complete AND load_rank = 1 AND row_rank > 1) AS tied_rows,
    count(*) FILTER (complete AND row_rank = 1) AS staged_rows
FROM placed
GROUP BY model
