WITH pairs AS (
    SELECT
        order_id,
        staged.order_status,
        seen.order_status AS furthest_status,
        seen._loaded_at AS furthest_loaded_at,
        MAP {
            'created': 1, 'approved': 2, 'invoiced': 3, 'processing': 4, 'shipped': 5,
            'delivered': 6, 'unavailable': 6, 'canceled': 6
        } AS step
    FROM stg_orders AS staged
    JOIN raw_orders AS seen USING (order_id)
)
SELECT * EXCLUDE (step)
FROM pairs
WHERE step[furthest_status] > step[order_status]
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY step[furthest_status] DESC, furthest_loaded_at DESC, furthest_status DESC
) = 1
