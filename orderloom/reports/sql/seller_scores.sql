SELECT
    seller_id,
    seller_state,
    total_orders,
    avg_review_score,
    rank() OVER (ORDER BY avg_review_score DESC) AS overall_rank,
    rank() OVER (PARTITION BY seller_state ORDER BY avg_review_score DESC) AS state_rank
FROM dim_sellers
WHERE avg_review_score IS NOT NULL
