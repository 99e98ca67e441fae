WITH changes AS (
    SELECT c.*, coalesce(code_name, '') AS new_status,
        new_status IN ('Delivered', 'Cancelled') AS is_final,
        row_number() OVER (PARTITION BY order_id ORDER BY change_ts, change_id) AS step
    FROM status_changes c
    LEFT JOIN lookup_codes ON code_id = new_status_id
), winners AS (
    SELECT order_id,
        coalesce(arg_min(new_status, step) FILTER (is_final), arg_max(new_status, step)) AS winner
    FROM changes
    GROUP BY order_id
), orders AS (
    SELECT o.*, coalesce(code_name, '') AS old_status,
        coalesce(if(old_status IN ('Delivered', 'Cancelled'), NULL, winner), old_status) AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes ON code_id = status_id
    LEFT JOIN winners USING (order_id)
), stock AS (
    SELECT product_id, sum(units) AS stock_qty
    FROM (
        SELECT product_id, stock_qty AS units FROM inventory
        UNION ALL
        SELECT product_id, quantity
        FROM order_items JOIN orders USING (order_id)
        WHERE status = 'Cancelled' AND old_status <> 'Cancelled'
    )
    GROUP BY product_id
)
SELECT order_id, line_no, product_id, quantity,
    least(quantity, quantity - stock_qty - sum(quantity) OVER newest_first)::BIGINT AS units_short
FROM order_items
JOIN orders USING (order_id)
JOIN stock USING (product_id)
WHERE status = 'Pending' AND quantity > 0 AND stock_qty < 0
WINDOW newest_first AS (PARTITION BY product_id ORDER BY order_ts DESC, order_id DESC, line_no DESC)
QUALIFY units_short > 0
