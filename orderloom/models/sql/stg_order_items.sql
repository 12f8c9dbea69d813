SELECT DISTINCT ON (1, 2)
    order_id,
    as_whole_number(r.order_item_id) AS order_item_id,
    product_id,
    seller_id,
    as_time(shipping_limit_date) AS shipping_limit_at,
    as_number(r.price) AS price,
    as_number(r.freight_value) AS freight_value,
    _loaded_at AS ingested_at,
    _source_file AS source_file
FROM raw_order_items r
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
ORDER BY ingested_at DESC, 3 DESC, 4 DESC, 5 DESC, 6 DESC, 7 DESC, source_file DESC
