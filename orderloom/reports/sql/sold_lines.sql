SELECT order_id, order_month, customer_state, product_category_name_en, price
FROM stg_order_items
JOIN fct_orders USING (order_id)
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
