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
), recent AS (
    SELECT product_id, sum(quantity) AS sold
    FROM order_items
    JOIN orders USING (order_id)
    WHERE status <> 'Cancelled' AND order_ts::DATE BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
    GROUP BY product_id
), shortfalls AS (
    SELECT supplier_id,
        coalesce(sold, 0) - coalesce(stock_qty, 0) - coalesce(units, 0) AS needed
    FROM products
    LEFT JOIN recent USING (product_id)
    LEFT JOIN inventory USING (product_id)
    LEFT JOIN returned USING (product_id)
)
SELECT supplier_id, supplier_name, contact_email, count(*) AS product_count,
    sum(needed)::BIGINT AS units
FROM shortfalls
LEFT JOIN suppliers USING (supplier_id)
WHERE needed > 0
GROUP BY supplier_id, supplier_name, contact_email
