SELECT DISTINCT ON (1, 2)
    order_id,
    as_whole_number(r.payment_sequential) AS payment_sequential,
    payment_type,
    as_whole_number(r.payment_installments) AS payment_installments,
    as_number(r.payment_value) AS payment_value,
    _loaded_at AS ingested_at,
    _source_file AS source_file
FROM raw_order_payments r
WHERE order_id IS NOT NULL
ORDER BY ingested_at DESC, 3 DESC, 4 DESC, 5 DESC, source_file DESC
