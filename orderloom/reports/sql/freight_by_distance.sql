SELECT
    250 * floor(2 * 6371 / 250 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
    )))::INTEGER AS band_km,
    count(*) AS item_count,
    avg(freight_value) AS avg_freight,
    avg(days_to_deliver) FILTER (is_delivered) AS avg_days_to_deliver
FROM stg_order_items
JOIN fct_orders USING (order_id)
LEFT JOIN stg_sellers USING (seller_id)
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN zip_locations a ON a.zip_code_prefix = seller_zip_code_prefix
LEFT JOIN zip_locations b ON b.zip_code_prefix = customer_zip_code_prefix
GROUP BY band_km
