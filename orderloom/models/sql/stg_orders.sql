SELECT DISTINCT ON (order_id)
    order_id,
    customer_id,
    order_status,
    as_time(order_purchase_timestamp) AS purchased_at,
    as_time(order_approved_at) AS approved_at,
    as_time(order_delivered_carrier_date) AS shipped_at,
    as_time(order_delivered_customer_date) AS delivered_at,
    as_time(order_estimated_delivery_date) AS estimated_delivery_at,
    _loaded_at AS ingested_at,
    _source_file AS source_file
FROM raw_orders
WHERE order_id IS NOT NULL
ORDER BY ingested_at DESC, 2 DESC, 3 DESC, 4 DESC, 5 DESC, 6 DESC, 7 DESC, 8 DESC, source_file DESC
