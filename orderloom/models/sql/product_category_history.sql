WITH per_load AS (
    SELECT product_id, _loaded_at, [max(product_category_name)] AS category
    FROM raw_products
    WHERE product_id IS NOT NULL
    GROUP BY product_id, _loaded_at
), moves AS (
    SELECT *
    FROM per_load
    QUALIFY category IS DISTINCT FROM lag(category) OVER (PARTITION BY product_id ORDER BY _loaded_at)
)
SELECT
    product_id,
    (row_number() OVER in_order)::INTEGER AS period_no,
    category[1] AS product_category_name,
    _loaded_at AS valid_from,
    lead(_loaded_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
WINDOW in_order AS (PARTITION BY product_id ORDER BY _loaded_at)
