SELECT DISTINCT ON (seller_id) * RENAME (_loaded_at AS ingested_at, _source_file AS source_file)
FROM raw_sellers
WHERE seller_id IS NOT NULL
ORDER BY _loaded_at DESC, 2 DESC, 3 DESC, 4 DESC, _source_file DESC
