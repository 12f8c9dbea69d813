SELECT DISTINCT ON (product_id)
    product_id,
    product_category_name,
    coalesce(english_name, product_category_name) AS product_category_name_en,
    as_whole_number(product_name_lenght) AS product_name_length,
    as_whole_number(product_description_lenght) AS product_description_length,
    as_whole_number(r.product_photos_qty) AS product_photos_qty,
    as_number(r.product_weight_g) AS product_weight_g,
    as_number(r.product_length_cm) AS product_length_cm,
    as_number(r.product_height_cm) AS product_height_cm,
    as_number(r.product_width_cm) AS product_width_cm,
    _loaded_at AS ingested_at,
    _source_file AS source_file
FROM raw_products r
LEFT JOIN category_translations USING (product_category_name)
WHERE product_id IS NOT NULL
ORDER BY
    ingested_at DESC, 2 DESC, 4 DESC, 5 DESC, 6 DESC, 7 DESC, 8 DESC, 9 DESC, 10 DESC,
    source_file DESC
