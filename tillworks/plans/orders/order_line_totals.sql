SELECT order_id, line_no, (quantity * unit_price::DECIMAL(24, 2))::DECIMAL(18, 2) AS line_total
FROM order_items
JOIN customer_orders USING (order_id)
