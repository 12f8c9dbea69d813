SELECT *
FROM fct_orders
JOIN dim_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
