WITH first_months AS (
    SELECT
        customer_unique_id,
        min(order_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM buyer_orders
    GROUP BY customer_unique_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    count(DISTINCT customer_unique_id) AS buyer_count,
    count(*) AS order_count,
    fsum(items_revenue) AS gmv,
    buyer_count / any_value(cohort_size) AS retention
FROM buyer_orders
JOIN first_months USING (customer_unique_id)
GROUP BY cohort_month, months_since
