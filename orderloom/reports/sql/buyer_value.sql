SELECT
    customer_unique_id,
    count(*) AS order_count,
    fsum(total_paid) AS total_paid,
    min(purchased_at) AS first_purchased_at,
    max(purchased_at) AS last_purchased_at,
    (max(max(purchased_at)::DATE) OVER () - max(purchased_at)::DATE)::INTEGER AS recency_days,
    list(customer_state ORDER BY purchased_at DESC, order_id DESC)[1] AS latest_state
FROM buyer_orders
GROUP BY customer_unique_id
