SELECT
    *,
    concat_ws(
        ', ',
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN seller_id IS NULL THEN 'seller_id' END,
        CASE WHEN price IS NOT NULL AND (as_number(price) >= 0.01) IS NOT TRUE THEN 'price' END,
        CASE WHEN freight_value IS NOT NULL AND (as_number(freight_value) >= 0) IS NOT TRUE
            THEN 'freight_value' END
    ) AS failed_columns
FROM raw_order_items
WHERE failed_columns <> ''
