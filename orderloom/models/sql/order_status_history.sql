WITH per_load AS (
    SELECT DISTINCT ON (order_id, _loaded_at) order_id, _loaded_at, order_status
    FROM raw_orders
    WHERE order_id IS NOT NULL
    ORDER BY customer_id DESC, order_status DESC
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at)
            - row_number() OVER (PARTITION BY order_id, order_status ORDER BY _loaded_at) AS island
    FROM per_load
), periods AS (
    SELECT order_id, order_status, min(_loaded_at) AS valid_from
    FROM islands
    GROUP BY order_id, order_status, island
)
SELECT
    order_id,
    (row_number() OVER in_order)::INTEGER AS period_no,
    order_status,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM periods
WINDOW in_order AS (PARTITION BY order_id ORDER BY valid_from)
