WITH changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, '') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
), watched AS (
    SELECT order_id, customer_id, order_ts + INTERVAL 48 HOUR AS due_ts, (
        SELECT min(change_ts) FROM changes c
        WHERE c.order_id = o.order_id AND new_status IN ('Shipped', 'Delivered', 'Cancelled')
    ) AS first_action_ts
    FROM customer_orders o
    WHERE order_ts >= TIMESTAMP '2024-09-01 00:00:00'
)
SELECT *
FROM watched
WHERE due_ts <= TIMESTAMP '2025-03-01 00:00:00'
    AND (first_action_ts IS NULL OR first_action_ts > due_ts)
