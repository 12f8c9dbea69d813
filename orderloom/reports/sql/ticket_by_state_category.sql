SELECT
    customer_state,
    product_category_name_en,
    count(DISTINCT order_id) AS order_count,
    coalesce(fsum(price), 0) AS revenue,
    revenue / order_count AS avg_ticket
FROM sold_lines
GROUP BY customer_state, product_category_name_en
