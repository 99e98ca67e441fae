WITH final_codes AS (
    SELECT code_id FROM lookup_codes WHERE code_name IN ('Delivered', 'Cancelled')
), logged AS (
    SELECT DISTINCT c.*
    FROM status_changes c
    JOIN customer_orders USING (order_id)
    WHERE received_ts <= TIMESTAMP '2025-01-15 00:00:00' AND status_id NOT IN (FROM final_codes)
), replayed AS (
    SELECT *
    FROM logged
    LEFT JOIN final_codes ON code_id = new_status_id
    QUALIFY count(code_id) OVER (
        PARTITION BY order_id ORDER BY received_ts, change_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
), outcomes AS (
    SELECT order_id, count(*) AS changes,
        last(new_status_id ORDER BY received_ts, change_id) AS last_status_id
    FROM replayed
    GROUP BY order_id
), returned AS (
    SELECT order_id, sum(quantity)::BIGINT AS units
    FROM outcomes
    JOIN order_items USING (order_id)
    WHERE last_status_id IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
    GROUP BY order_id
)
SELECT order_id, coalesce(last_status_id, status_id) AS status_id,
    coalesce(changes, 0) AS changes_replayed, coalesce(units, 0) AS units_restored
FROM customer_orders
LEFT JOIN outcomes USING (order_id)
LEFT JOIN returned USING (order_id)
