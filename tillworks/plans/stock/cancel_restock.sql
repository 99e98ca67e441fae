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
), returned AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM orders
    JOIN closings USING (order_id)
    JOIN order_items USING (order_id)
    WHERE status NOT IN ('Delivered', 'Cancelled') AND new_status = 'Cancelled'
    GROUP BY product_id
)
SELECT product_id, coalesce(i.stock_qty, 0) AS stock_before, coalesce(units, 0) AS units_restored,
    stock_before + units_restored AS stock_qty
FROM inventory i
FULL JOIN returned USING (product_id)
