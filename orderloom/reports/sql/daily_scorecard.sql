WITH sales AS (
    SELECT purchased_at::DATE AS report_date, count(*) AS sold, fsum(items_revenue) AS amount
    FROM fct_orders
    GROUP BY report_date
), arrivals AS (
    SELECT
        delivered_at::DATE AS report_date,
        count(*) AS arrived,
        count(*) FILTER (is_on_time) AS punctual
    FROM fct_orders
    WHERE is_delivered
    GROUP BY report_date
), calendar AS (
    SELECT
        unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT report_date AS seen FROM sales UNION SELECT report_date FROM arrivals)
)
SELECT
    report_date,
    coalesce(sold, 0) AS order_count,
    coalesce(amount, 0) AS gmv,
    coalesce(arrived, 0) AS delivered_count,
    coalesce(punctual, 0) AS on_time_count,
    coalesce(sum(amount) OVER last_week, 0) AS gmv_7d,
    sum(punctual) OVER last_week / sum(arrived) OVER last_week AS on_time_rate_7d
FROM calendar
LEFT JOIN sales USING (report_date)
LEFT JOIN arrivals USING (report_date)
WINDOW last_week AS (ORDER BY report_date RANGE INTERVAL 6 DAY PRECEDING)
