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
SELECT c.change_id, c.order_id,
    (SELECT count(*) FROM status_changes s WHERE s.change_id = c.change_id) AS copies,
    CASE
        WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN o.status IN ('Delivered', 'Cancelled') THEN 'already_closed'
        WHEN c.change_id = w.change_id THEN 'applied'
        WHEN c.new_status IN ('Delivered', 'Cancelled') AND c.new_status <> w.new_status
            THEN 'conflict'
        ELSE 'superseded'
    END AS verdict,
    min(c.received_ts) OVER (
        PARTITION BY c.order_id ORDER BY c.change_ts DESC, c.change_id DESC
    ) < c.received_ts AS out_of_order
FROM changes c
JOIN winners w ON w.order_id = c.order_id
LEFT JOIN orders o ON o.order_id = c.order_id
