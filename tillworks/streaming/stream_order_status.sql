WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, '') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
), winners AS (
    SELECT *, new_status IN ('Delivered', 'Cancelled') AS closes
    FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY closes DESC, if(closes, change_ts, NULL), if(closes, change_id, NULL),
            change_ts DESC, change_id DESC
    ) = 1
)
SELECT order_id, new_status_id AS status_id, change_id, change_ts AS status_since,
    (SELECT max(change_ts) FROM changes c WHERE c.order_id = w.order_id) AS last_change_ts
FROM winners w
JOIN orders USING (order_id)
WHERE status NOT IN ('Delivered', 'Cancelled')
