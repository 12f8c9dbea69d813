WITH months AS (
    SELECT order_month, count(*) AS order_count, fsum(items_revenue) AS gmv
    FROM fct_orders
    GROUP BY order_month
)
SELECT m.*, m.gmv / m.order_count AS avg_ticket, earlier.gmv AS previous_gmv
FROM months m
LEFT JOIN months earlier ON earlier.order_month + INTERVAL 1 MONTH = m.order_month
