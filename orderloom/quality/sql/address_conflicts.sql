WITH addresses(party, party_id, zip_code_prefix, state) AS (
    SELECT 'customer', customer_id, customer_zip_code_prefix, customer_state FROM stg_customers
    UNION ALL
    SELECT 'seller', seller_id, seller_zip_code_prefix, seller_state FROM stg_sellers
)
SELECT
    given.*,
    located.zip_code_prefix AS located_prefix,
    located.state AS located_state,
    CASE
        WHEN located_prefix IS NULL THEN 'unknown_prefix'
        WHEN upper(trim(coalesce(given.state, ''), ' ')) <> upper(trim(located_state, ' ')) THEN 'other_state'
        WHEN given.state <> located_state THEN 'misspelt_state'
        WHEN given.zip_code_prefix <> located_prefix THEN 'lost_zeros'
    END AS finding
FROM addresses AS given
LEFT JOIN zip_locations AS located
    ON located.zip_code_prefix = lpad(given.zip_code_prefix, greatest(length(given.zip_code_prefix), 5)::INTEGER, '0')
WHERE finding IS NOT NULL
