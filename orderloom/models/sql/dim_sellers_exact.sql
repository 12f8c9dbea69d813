SELECT
    s.* EXCLUDE (ingested_at, source_file),
    (
        SELECT count(DISTINCT order_id) FROM stg_order_items WHERE seller_id = s.seller_id
    ) AS total_orders,
    (
        SELECT coalesce(fsum(price), 0) FROM stg_order_items WHERE seller_id = s.seller_id
    ) AS total_revenue,
    (
        SELECT round(100 * sum(review_score) / count(review_score)) / 100
        FROM (SELECT DISTINCT seller_id, order_id FROM stg_order_items)
        JOIN stg_order_reviews USING (order_id)
        WHERE seller_id = s.seller_id
    ) AS avg_review_score
FROM stg_sellers s
