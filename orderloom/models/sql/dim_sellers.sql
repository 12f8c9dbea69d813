SELECT
    s.* EXCLUDE (ingested_at, source_file),
    count(DISTINCT order_id) AS total_orders,
    coalesce(fsum(price), 0) AS total_revenue,
    round(100 * sum(review_score) / count(review_score)) / 100 AS avg_review_score
FROM stg_sellers s
LEFT JOIN stg_order_items USING (seller_id)
LEFT JOIN stg_order_reviews USING (order_id)
GROUP BY ALL
