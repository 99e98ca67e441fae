WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), requested AS (
    SELECT DISTINCT order_id,
        (SELECT count(*) FROM order_items i WHERE i.order_id = r.order_id) AS lines
    FROM service_requests r
    WHERE request_type = 'delete_order' AND order_id IS NOT NULL
)
SELECT order_id,
    CASE
        WHEN status IS NULL THEN 'not_found'
        WHEN status = 'Delivered' THEN 'deleted'
        ELSE 'not_delivered'
    END AS outcome,
    if(outcome = 'deleted', lines, 0) AS lines_deleted,
    lines - lines_deleted AS lines_left
FROM requested
LEFT JOIN orders USING (order_id)
