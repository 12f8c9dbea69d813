-- One row per raw row and check on it, with the value assessed and whether it is faulted.
SELECT 'orders_suite' AS suite, _loaded_at, checks.*
FROM (SELECT *, count(order_id) OVER (PARTITION BY order_id) AS copies FROM raw_orders), LATERAL (
    VALUES
        ('not_null', 'order_id', NULL, order_id IS NULL),
        ('not_null', 'customer_id', NULL, customer_id IS NULL),
        ('not_null', 'order_status', NULL, order_status IS NULL),
        ('not_null', 'order_purchase_timestamp', NULL, order_purchase_timestamp IS NULL),
        ('unique', 'order_id', order_id, copies > 1),
        ('in_set', 'order_status', order_status, order_status NOT IN (
            'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'unavailable',
            'canceled'
        )),
        ('row_count', '*', NULL, NULL)
) AS checks(check_name, column_name, raw_value, faulted)
UNION ALL
SELECT 'order_items_suite', _loaded_at, checks.*
FROM raw_order_items, LATERAL (
    VALUES
        ('not_null', 'order_id', NULL, order_id IS NULL),
        ('not_null', 'product_id', NULL, product_id IS NULL),
        ('not_null', 'seller_id', NULL, seller_id IS NULL),
        ('between', 'price', price, coalesce(as_number(price) < 0.01, price IS NOT NULL)),
        ('between', 'freight_value', freight_value,
            coalesce(as_number(freight_value) < 0, freight_value IS NOT NULL)),
        ('row_count', '*', NULL, NULL)
) AS checks
UNION ALL
SELECT 'order_payments_suite', _loaded_at, checks.*
FROM raw_order_payments, LATERAL (
    VALUES
        ('not_null', 'order_id', NULL, order_id IS NULL),
        ('not_null', 'payment_type', NULL, payment_type IS NULL),
        ('in_set', 'payment_type', payment_type,
            payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')),
        ('between', 'payment_value', payment_value,
            coalesce(as_number(payment_value) < 0, payment_value IS NOT NULL)),
        ('between', 'payment_installments', payment_installments, coalesce(
            as_number(payment_installments) NOT BETWEEN 0 AND 24, payment_installments IS NOT NULL
        )),
        ('row_count', '*', NULL, NULL)
) AS checks
UNION ALL
SELECT 'order_reviews_suite', _loaded_at, checks.*
FROM raw_order_reviews, LATERAL (
    VALUES
        ('not_null', 'review_id', NULL, review_id IS NULL),
        ('not_null', 'order_id', NULL, order_id IS NULL),
        ('between', 'review_score', review_score,
            coalesce(as_number(review_score) NOT BETWEEN 1 AND 5, review_score IS NOT NULL)),
        ('row_count', '*', NULL, NULL)
) AS checks
UNION ALL
SELECT 'customers_suite', _loaded_at, checks.*
FROM (
    SELECT *, count(customer_id) OVER (PARTITION BY customer_id) AS copies FROM raw_customers
), LATERAL (
    VALUES
        ('not_null', 'customer_id', NULL, customer_id IS NULL),
        ('not_null', 'customer_state', NULL, customer_state IS NULL),
        ('unique', 'customer_id', customer_id, copies > 1),
        ('length', 'customer_state', customer_state, length(customer_state) <> 2),
        ('row_count', '*', NULL, NULL)
) AS checks
