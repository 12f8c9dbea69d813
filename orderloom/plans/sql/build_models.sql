WITH versions(grain, id, number, _loaded_at) AS (
    SELECT 'order', order_id, NULL, _loaded_at FROM raw_orders
    UNION ALL
    SELECT 'line', order_id, as_whole_number(order_item_id), _loaded_at
    FROM raw_order_items WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'payment', order_id, as_whole_number(payment_sequential), _loaded_at
    FROM raw_order_payments
    UNION ALL
    SELECT 'review', review_id, NULL, _loaded_at FROM raw_order_reviews WHERE order_id IS NOT NULL
    UNION ALL SELECT 'customer', customer_id, NULL, _loaded_at FROM raw_customers
    UNION ALL SELECT 'seller', seller_id, NULL, _loaded_at FROM raw_sellers
    UNION ALL SELECT 'product', product_id, NULL, _loaded_at FROM raw_products
), early_keys AS (
    SELECT DISTINCT grain, id, number
    FROM versions
    WHERE id IS NOT NULL AND _loaded_at < TIMESTAMP '2024-12-01'
), models(model, grain, final_rows, amount) AS (
    SELECT 'stg_orders', 'order', count(*), NULL FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items', 'line', count(*), coalesce(fsum(price), 0) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_payments', 'payment', count(*), coalesce(fsum(payment_value), 0)
    FROM stg_order_payments
    UNION ALL SELECT 'stg_order_reviews', 'review', count(*), NULL FROM stg_order_reviews
    UNION ALL SELECT 'stg_customers', 'customer', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_sellers', 'seller', count(*), NULL FROM stg_sellers
    UNION ALL SELECT 'stg_products', 'product', count(*), NULL FROM stg_products
    UNION ALL SELECT 'fct_orders', 'order', count(*), coalesce(fsum(items_revenue), 0) FROM fct_orders
    UNION ALL SELECT 'dim_customers', 'customer', count(*), NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product', count(*), NULL FROM dim_products
    UNION ALL
    SELECT 'dim_sellers', 'seller', count(*), coalesce(fsum(total_revenue), 0) FROM dim_sellers
)
SELECT
    model,
    if(starts_with(model, 'stg_'), 'staging', 'marts') AS layer,
    if(starts_with(model, 'stg_'), 'view', 'table') AS materialized,
    (SELECT count(*) FROM early_keys WHERE grain = models.grain) AS first_rows,
    final_rows,
    amount
FROM models
