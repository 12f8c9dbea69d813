WITH RECURSIVE seen AS (
    SELECT DISTINCT customer_id, customer_unique_id AS buyer
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
), reach(buyer, other) AS (
    SELECT buyer, buyer FROM seen
    UNION
    SELECT reach.buyer, there.buyer
    FROM reach
    JOIN seen here ON here.buyer = reach.other
    JOIN seen there ON there.customer_id = here.customer_id
)
SELECT
    reach.buyer AS customer_unique_id,
    min(other) AS group_id,
    count(DISTINCT other) AS group_size,
    count(DISTINCT customer_id) AS group_customers
FROM reach
JOIN seen ON seen.buyer = reach.other
GROUP BY reach.buyer
