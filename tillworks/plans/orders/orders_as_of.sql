WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, '') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
    WHERE change_ts <= TIMESTAMP '2025-01-15 00:00:00'
), winners AS (
    SELECT *, new_status IN ('Delivered', 'Cancelled') AS closes
    FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY closes DESC, if(closes, change_ts, NULL), if(closes, change_id, NULL),
            change_ts DESC, change_id DESC
    ) = 1
)
SELECT o.order_id, o.status_id AS stored_status_id,
    coalesce(w.new_status_id, o.status_id) AS status_id, w.change_id
FROM orders o
LEFT JOIN winners w ON w.order_id = o.order_id AND o.status NOT IN ('Delivered', 'Cancelled')
