-- The raw tables, each with the number of fields in its records.
SELECT * FROM (
    VALUES
        ('raw_orders', 8),
        ('raw_order_items', 7),
        ('raw_order_payments', 5),
        ('raw_order_reviews', 7),
        ('raw_customers', 5),
        ('raw_sellers', 4),
        ('raw_products', 9),
        ('raw_category_translation', 2),
        ('raw_geolocation', 5)
) AS expected(table_name, width)
