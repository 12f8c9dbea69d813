WITH numbers(table_name, column_name, _loaded_at, text, low, high) AS (
    SELECT 'raw_order_items', 'price', _loaded_at, price, 0.01, NULL FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'freight_value', _loaded_at, freight_value, 0, NULL FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', 'payment_value', _loaded_at, payment_value, 0, NULL FROM raw_order_payments
    UNION ALL SELECT 'raw_order_payments', 'payment_installments', _loaded_at, payment_installments, 0, 24
    FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', 'review_score', _loaded_at, review_score, 1, 5 FROM raw_order_reviews
), banded(table_name, column_name, _loaded_at, band) AS (
    SELECT table_name, column_name, _loaded_at, CASE
        WHEN text IS NULL THEN NULL
        WHEN number IS NULL THEN 'unreadable'
        WHEN number < low THEN 'too low'
        WHEN number > high OR number >= 2 ** 56 THEN 'too high'
        WHEN high IS NOT NULL THEN floor(number)::BIGINT::VARCHAR
        WHEN number = 0 THEN 'zero'
        ELSE greatest(floor(log2(number)), -7)::BIGINT::VARCHAR
    END
    FROM (SELECT *, as_number(text) AS number FROM numbers)
    UNION ALL
    SELECT 'raw_customers', 'customer_state', _loaded_at, if(length(customer_state) != 2, 'unexpected', customer_state)
    FROM raw_customers
    UNION ALL
    SELECT 'raw_orders', 'order_status', _loaded_at, if(order_status NOT IN (
        'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'unavailable', 'canceled'
    ), 'unexpected', order_status)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_payments', 'payment_type', _loaded_at, if(payment_type NOT IN (
        'credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'
    ), 'unexpected', payment_type)
    FROM raw_order_payments
), shares AS (
    SELECT *, size / sum(size) OVER (PARTITION BY table_name, column_name, load_month) AS share
    FROM (
        SELECT table_name, column_name, date_trunc('month', _loaded_at)::TIMESTAMP AS load_month, band, count(*) AS size
        FROM banded
        GROUP BY ALL
    )
), changes AS (
    SELECT table_name, column_name, load_month, band, sum(size) AS size, sum(share) AS gain, min(share) AS least_share
    FROM (
        SELECT * FROM shares
        UNION ALL
        SELECT table_name, column_name, load_month + INTERVAL 1 MONTH, band, 0, -share FROM shares
    )
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    load_month,
    sum(size)::BIGINT AS row_count,
    CASE WHEN min(least_share) < 0 THEN sum(abs(gain)) / 2 END AS shift
FROM changes
GROUP BY ALL
HAVING row_count > 0
