SELECT * EXCLUDE (ingested_at, source_file) FROM stg_products
