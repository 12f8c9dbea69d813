SELECT
    days_vs_estimate,
    count(*) AS order_count,
    avg(review_score) AS avg_review_score,
    count(*) FILTER (review_score IN (1, 2)) AS low_score_count,
    low_score_count / order_count AS low_score_share
FROM fct_orders
WHERE is_delivered AND review_score BETWEEN 1 AND 5
GROUP BY days_vs_estimate
