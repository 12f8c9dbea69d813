WITH loads AS (
    SELECT table_name, _loaded_at::DATE AS load_date, count(*) AS loaded
    FROM (
        SELECT 'raw_orders' AS table_name, _loaded_at FROM raw_orders
        UNION ALL SELECT 'raw_order_items', _loaded_at FROM raw_order_items
        UNION ALL SELECT 'raw_order_payments', _loaded_at FROM raw_order_payments
        UNION ALL SELECT 'raw_order_reviews', _loaded_at FROM raw_order_reviews
        UNION ALL SELECT 'raw_customers', _loaded_at FROM raw_customers
    )
    GROUP BY ALL
), calendar AS (
    SELECT
        table_name,
        min(loads.load_date) AS first_date,
        unnest(generate_series(
            min(loads.load_date), max(loads.load_date), INTERVAL 1 DAY
        ))::DATE AS load_date
    FROM loads
    GROUP BY table_name
), volumes AS (
    SELECT
        table_name,
        load_date,
        coalesce(loaded, 0) AS rows_loaded,
        CASE WHEN load_date - first_date >= 28 THEN (
            SELECT coalesce(sum(loaded), 0) / 28
            FROM loads earlier
            WHERE earlier.table_name = c.table_name
                AND c.load_date - earlier.load_date BETWEEN 1 AND 28
        ) END AS baseline
    FROM calendar c
    LEFT JOIN loads USING (table_name, load_date)
)
SELECT
    *,
    CASE WHEN rows_loaded = 0 THEN 'missing' WHEN rows_loaded > 2 * baseline THEN 'high' ELSE 'ok' END
        AS status
FROM volumes
