-- The accepted size of a full export, by suite.
SELECT * FROM (
    VALUES
        ('orders_suite', 90000, 120000),
        ('order_items_suite', 100000, 130000),
        ('order_payments_suite', 95000, 120000),
        ('order_reviews_suite', 90000, 110000),
        ('customers_suite', 90000, 110000)
) AS bounds(suite, fewest, most)
