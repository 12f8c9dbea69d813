WITH trips AS (
    SELECT DISTINCT order_id, seller_state, customer_state, is_on_time, days_to_deliver
    FROM fct_orders
    JOIN stg_order_items USING (order_id)
    LEFT JOIN stg_sellers USING (seller_id)
    LEFT JOIN stg_customers USING (customer_id)
    WHERE is_delivered
)
SELECT
    seller_state,
    customer_state,
    count(*) AS order_count,
    count(*) FILTER (is_on_time) AS on_time_count,
    on_time_count / order_count AS on_time_rate,
    avg(days_to_deliver) AS avg_days_to_deliver
FROM trips
GROUP BY seller_state, customer_state
