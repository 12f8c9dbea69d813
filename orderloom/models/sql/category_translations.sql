SELECT DISTINCT ON (product_category_name)
    product_category_name, product_category_name_english AS english_name
FROM raw_category_translation
ORDER BY _loaded_at DESC, english_name DESC
