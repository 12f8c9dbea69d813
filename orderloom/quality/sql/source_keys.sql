-- The key of every row of the sources that must be unique, with the row's data as one list.
SELECT
    'raw_orders' AS table_name,
    'order_id' AS column_name,
    order_id AS key_value,
    [*COLUMNS('^[a-z]')] AS version,
    _loaded_at
FROM raw_orders
UNION ALL
SELECT 'raw_customers', 'customer_id', customer_id, [*COLUMNS('^[a-z]')], _loaded_at
FROM raw_customers
UNION ALL
SELECT 'raw_sellers', 'seller_id', seller_id, [*COLUMNS('^[a-z]')], _loaded_at
FROM raw_sellers
UNION ALL
SELECT 'raw_products', 'product_id', product_id, [*COLUMNS('^[a-z]')], _loaded_at
FROM raw_products
UNION ALL
SELECT
    'raw_category_translation', 'product_category_name', product_category_name,
    [*COLUMNS('^[a-z]')], _loaded_at
FROM raw_category_translation
