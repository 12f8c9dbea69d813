WITH sales AS (
    SELECT
        product_id,
        count(*) AS item_count,
        count(DISTINCT order_id) AS order_count,
        round(coalesce(fsum(price), 0)::DECIMAL(38, 6), 2)::DOUBLE AS revenue
    FROM stg_order_items
    GROUP BY product_id
)
SELECT
    product_id,
    product_category_name_en,
    (
        row_number() OVER (PARTITION BY product_category_name_en ORDER BY revenue DESC, product_id)
    )::INTEGER AS category_rank,
    sales.* EXCLUDE (product_id)
FROM sales
JOIN dim_products USING (product_id)
QUALIFY category_rank <= 10
