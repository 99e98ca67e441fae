SELECT order_id,
    count(line_no) AS line_count,
    count(line_no) - count(unit_price) AS unpriced_lines,
    coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(18, 2) AS order_total
FROM customer_orders
LEFT JOIN order_items USING (order_id)
GROUP BY order_id
