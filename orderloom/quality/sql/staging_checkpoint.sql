WITH assessed AS (
    SELECT 'orders_suite' AS suite, checks.*
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM stg_orders), LATERAL (
        VALUES
            ('not_null', 'order_id', order_id IS NULL),
            ('not_null', 'customer_id', customer_id IS NULL),
            ('not_null', 'order_status', order_status IS NULL),
            ('not_null', 'purchased_at', purchased_at IS NULL),
            ('unique', 'order_id', copies > 1),
            ('in_set', 'order_status', order_status NOT IN (
                'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered',
                'unavailable', 'canceled'
            ))
    ) AS checks(check_name, column_name, faulted)
    UNION ALL
    SELECT 'order_items_suite', checks.*
    FROM stg_order_items, LATERAL (
        VALUES
            ('not_null', 'order_id', order_id IS NULL),
            ('not_null', 'product_id', product_id IS NULL),
            ('not_null', 'seller_id', seller_id IS NULL),
            ('between', 'price', price < 0.01),
            ('between', 'freight_value', freight_value < 0)
    ) AS checks
    UNION ALL
    SELECT 'order_payments_suite', checks.*
    FROM stg_order_payments, LATERAL (
        VALUES
            ('not_null', 'order_id', order_id IS NULL),
            ('not_null', 'payment_type', payment_type IS NULL),
            ('in_set', 'payment_type', payment_type NOT IN (
                'credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'
            )),
            ('between', 'payment_value', payment_value < 0),
            ('between', 'payment_installments', payment_installments NOT BETWEEN 0 AND 24)
    ) AS checks
    UNION ALL
    SELECT 'order_reviews_suite', checks.*
    FROM stg_order_reviews, LATERAL (
        VALUES
            ('not_null', 'review_id', review_id IS NULL),
            ('not_null', 'order_id', order_id IS NULL),
            ('between', 'review_score', review_score NOT BETWEEN 1 AND 5)
    ) AS checks
    UNION ALL
    SELECT 'customers_suite', checks.*
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM stg_customers), LATERAL (
        VALUES
            ('not_null', 'customer_id', customer_id IS NULL),
            ('not_null', 'customer_state', customer_state IS NULL),
            ('unique', 'customer_id', copies > 1),
            ('length', 'customer_state', length(customer_state) <> 2)
    ) AS checks
)
SELECT
    suite,
    check_name,
    column_name,
    count(*) AS table_rows,
    count(*) FILTER (faulted) AS unexpected_count,
    unexpected_count / table_rows AS unexpected_share,
    unexpected_count = 0 AS success
FROM assessed
GROUP BY suite, check_name, column_name
