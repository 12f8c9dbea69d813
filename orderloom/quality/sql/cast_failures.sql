WITH texts AS (
    SELECT 'raw_orders' AS table_name, column_name, raw_text
    FROM raw_orders UNPIVOT (raw_text FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ))
    UNION ALL
    SELECT 'raw_order_items', column_name, raw_text
    FROM raw_order_items UNPIVOT (raw_text FOR column_name IN (
        order_item_id, shipping_limit_date, price, freight_value
    ))
    UNION ALL
    SELECT 'raw_order_payments', column_name, raw_text
    FROM raw_order_payments UNPIVOT (raw_text FOR column_name IN (
        payment_sequential, payment_installments, payment_value
    ))
    UNION ALL
    SELECT 'raw_order_reviews', column_name, raw_text
    FROM raw_order_reviews UNPIVOT (raw_text FOR column_name IN (
        review_score, review_creation_date, review_answer_timestamp
    ))
    UNION ALL
    SELECT 'raw_products', column_name, raw_text
    FROM raw_products UNPIVOT (raw_text FOR column_name IN (COLUMNS('_(lenght|qty|g|cm)$')))
), assessed AS (
    SELECT
        *,
        CASE
            WHEN regexp_matches(column_name, '_(timestamp|at|date)$') THEN 'timestamp'
            WHEN regexp_matches(column_name, '(price|_value|_g|_cm)$') THEN 'double'
            ELSE 'int'
        END AS target_type,
        CASE target_type
            WHEN 'timestamp' THEN as_time(raw_text) IS NULL
            WHEN 'double' THEN as_number(raw_text) IS NULL
            ELSE as_whole_number(raw_text) IS NULL
        END AS unreadable
    FROM texts
)
SELECT
    table_name,
    column_name,
    target_type,
    count(*) AS value_count,
    count(*) FILTER (unreadable) AS unreadable_count,
    min(raw_text) FILTER (unreadable) AS first_unreadable
FROM assessed
GROUP BY ALL
