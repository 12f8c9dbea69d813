SELECT
    o.* EXCLUDE (ingested_at, source_file),
    (delivered_at::DATE - purchased_at::DATE)::INTEGER AS days_to_deliver,
    (delivered_at::DATE - estimated_delivery_at::DATE)::INTEGER AS days_vs_estimate,
    sold.*,
    paid.*,
    last_review.*,
    order_status IS NOT DISTINCT FROM 'delivered' AS is_delivered,
    (delivered_at <= estimated_delivery_at) IS TRUE AS is_on_time,
    purchased_at::DATE::TIMESTAMP AS order_date,
    date_trunc('month', purchased_at)::TIMESTAMP AS order_month
FROM stg_orders o
LEFT JOIN LATERAL (
    SELECT
        count(*) AS items_count,
        coalesce(fsum(price), 0) AS items_revenue,
        coalesce(fsum(freight_value), 0) AS freight_total
    FROM stg_order_items WHERE order_id = o.order_id
) sold ON true
LEFT JOIN LATERAL (
    SELECT
        coalesce(fsum(payment_value), 0) AS total_paid,
        if(count(*) > 0, count(DISTINCT payment_type), NULL) AS payment_methods_count,
        string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_types
    FROM stg_order_payments WHERE order_id = o.order_id
) paid ON true
LEFT JOIN LATERAL (
    SELECT review_score, review_comment_message
    FROM stg_order_reviews WHERE order_id = o.order_id
    ORDER BY review_created_at DESC NULLS FIRST, review_id DESC
    LIMIT 1
) last_review ON true
