WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), closings AS (
    SELECT c.*, s.code_name AS new_status
    FROM status_changes c
    JOIN lookup_codes s ON s.code_id = c.new_status_id
    WHERE s.code_name IN ('Delivered', 'Cancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_ts, change_id) = 1
)
SELECT product_id, order_id, change_id, change_ts, sum(quantity)::BIGINT AS units_restored,
    coalesce(stock_qty, 0)
        + (sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY change_ts, change_id))::BIGINT
        AS stock_after
FROM orders
JOIN closings USING (order_id)
JOIN order_items USING (order_id)
LEFT JOIN inventory USING (product_id)
WHERE status NOT IN ('Delivered', 'Cancelled') AND new_status = 'Cancelled'
GROUP BY product_id, order_id, change_id, change_ts, stock_qty
