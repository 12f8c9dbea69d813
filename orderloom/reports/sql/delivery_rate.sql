SELECT
    order_month,
    count(*) AS order_count,
    count(*) FILTER (is_delivered) AS delivered_count,
    delivered_count / order_count AS delivery_rate
FROM fct_orders
GROUP BY order_month
