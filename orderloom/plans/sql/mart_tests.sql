WITH ids(model, column_name, id) AS (
    SELECT 'fct_orders', 'order_id', order_id FROM fct_orders
    UNION ALL SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'dim_sellers', 'seller_id', seller_id FROM dim_sellers
), assessed(model, check_name, column_name, faulted) AS (
    SELECT model, 'not_null', column_name, id IS NULL FROM ids
    UNION ALL
    SELECT model, 'unique', column_name, count(id) OVER (PARTITION BY model, id) > 1 FROM ids
    UNION ALL
    SELECT 'fct_orders', 'relationships', 'customer_id',
        customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers)
    FROM fct_orders
    UNION ALL
    SELECT 'fct_orders', 'between', 'days_to_deliver', days_to_deliver < 0 FROM fct_orders
    UNION ALL
    SELECT 'fct_orders', 'between', 'total_paid', round(total_paid, 2) < 0 FROM fct_orders
    UNION ALL
    SELECT 'fct_orders', 'between', 'review_score', review_score NOT BETWEEN 1 AND 5 FROM fct_orders
    UNION ALL
    SELECT 'dim_sellers', 'between', 'avg_review_score', avg_review_score NOT BETWEEN 1 AND 5
    FROM dim_sellers
), results AS (
    SELECT
        model,
        check_name,
        column_name,
        count(*) AS table_rows,
        count(*) FILTER (faulted) AS unexpected_count,
        unexpected_count = 0 AS success
    FROM assessed
    GROUP BY model, check_name, column_name
)
SELECT *, bool_and(success) OVER (PARTITION BY model) AS published FROM results
