SELECT
    [
        'month+state+category', 'month+state', 'month+category', 'month',
        'state+category', 'state', 'category', 'total'
    ][grouping(order_month, customer_state, product_category_name_en) + 1] AS grain,
    order_month,
    customer_state,
    product_category_name_en,
    count(*) AS item_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(fsum(price), 0) AS gmv
FROM sold_lines
GROUP BY CUBE (order_month, customer_state, product_category_name_en)
HAVING count(*) > 0
