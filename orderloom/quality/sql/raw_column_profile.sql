WITH cells AS (
    SELECT table_name, unnest(map_keys(fields)) AS column_name, unnest(map_values(fields)) AS cell
    FROM (
        SELECT 'raw_orders' AS table_name, r::MAP(TEXT, TEXT) AS fields FROM raw_orders r
        UNION ALL SELECT 'raw_order_items', r::MAP(TEXT, TEXT) FROM raw_order_items r
        UNION ALL SELECT 'raw_order_payments', r::MAP(TEXT, TEXT) FROM raw_order_payments r
        UNION ALL SELECT 'raw_order_reviews', r::MAP(TEXT, TEXT) FROM raw_order_reviews r
        UNION ALL SELECT 'raw_customers', r::MAP(TEXT, TEXT) FROM raw_customers r
        UNION ALL SELECT 'raw_sellers', r::MAP(TEXT, TEXT) FROM raw_sellers r
        UNION ALL SELECT 'raw_products', r::MAP(TEXT, TEXT) FROM raw_products r
        UNION ALL
        SELECT 'raw_category_translation', r::MAP(TEXT, TEXT) FROM raw_category_translation r
        UNION ALL SELECT 'raw_geolocation', r::MAP(TEXT, TEXT) FROM raw_geolocation r
    )
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS all_rows, count(cell) AS filled_rows
    FROM cells
    WHERE column_name NOT IN ('_loaded_at', '_source_file')
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    sum(all_rows)::BIGINT AS row_count,
    sum(all_rows - filled_rows)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    min(length(cell))::INTEGER AS min_length,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY filled_rows DESC, cell) AS top_value,
    max(filled_rows) AS top_count
FROM counted
GROUP BY table_name, column_name
