WITH per_load AS (
    SELECT DISTINCT ON (seller_id, _loaded_at) *, [seller_zip_code_prefix, seller_city, seller_state] AS address
    FROM raw_sellers
    WHERE seller_id IS NOT NULL
    ORDER BY seller_zip_code_prefix DESC, seller_city DESC, seller_state DESC
), moves AS (
    SELECT *
    FROM per_load
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY seller_id ORDER BY _loaded_at)
)
SELECT
    seller_id,
    (row_number() OVER in_order)::INTEGER AS period_no,
    seller_zip_code_prefix,
    seller_city,
    seller_state,
    _loaded_at AS valid_from,
    lead(_loaded_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
WINDOW in_order AS (PARTITION BY seller_id ORDER BY _loaded_at)
