SELECT
    order_date,
    count(*) AS order_count,
    sum(items_count)::BIGINT AS item_count,
    fsum(items_revenue) AS gmv,
    fsum(freight_total) AS freight_total,
    fsum(total_paid) AS total_paid
FROM fct_orders
GROUP BY order_date
