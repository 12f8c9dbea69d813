SELECT
    order_id,
    order_status,
    round(100 * (items_revenue + freight_total)::DECIMAL(30, 6))::BIGINT AS due_cents,
    round(100 * total_paid::DECIMAL(30, 6))::BIGINT AS paid_cents,
    paid_cents - due_cents AS gap_cents,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM stg_order_items) THEN 'no_items'
        WHEN order_id NOT IN (SELECT order_id FROM stg_order_payments) THEN 'no_payments'
        WHEN gap_cents > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS reason
FROM fct_orders
WHERE abs(gap_cents) > 1
