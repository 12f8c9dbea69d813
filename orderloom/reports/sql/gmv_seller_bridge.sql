WITH sales AS (
    SELECT [seller_id] AS seller, order_month, coalesce(sum(price), 0) AS amount
    FROM stg_order_items
    JOIN fct_orders USING (order_id)
    WHERE order_month IS NOT NULL
    GROUP BY seller_id, order_month
)
SELECT
    order_month,
    coalesce(sum(earlier), 0) AS previous_gmv,
    coalesce(sum(amount) FILTER (earlier IS NULL), 0) AS from_starting_sellers,
    coalesce(sum(amount - earlier) FILTER (amount > earlier), 0) AS from_growing_sellers,
    coalesce(sum(amount - earlier) FILTER (amount < earlier), 0) AS from_shrinking_sellers,
    coalesce(sum(-earlier) FILTER (amount IS NULL), 0) AS from_stopping_sellers,
    sum(amount) AS gmv
FROM sales
FULL JOIN (SELECT seller, order_month + INTERVAL 1 MONTH AS order_month, amount AS earlier FROM sales)
    USING (seller, order_month)
GROUP BY order_month
HAVING gmv IS NOT NULL
