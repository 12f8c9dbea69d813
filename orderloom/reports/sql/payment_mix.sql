SELECT
    order_month,
    payment_type,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(fsum(payment_value), 0) AS amount,
    CASE WHEN round(sum(amount) OVER in_month, 2) <> 0
        THEN amount / sum(amount) OVER in_month END AS amount_share,
    avg(payment_installments) AS avg_installments
FROM stg_order_payments
JOIN fct_orders USING (order_id)
GROUP BY order_month, payment_type
WINDOW in_month AS (PARTITION BY order_month)
