SELECT o.order_id, o.order_ts, o.customer_id, c.full_name,
    status.code_name AS status_name, method.code_name AS method_name,
    i.line_no, p.product_name, category.code_name AS category_name, s.supplier_name,
    i.quantity, i.unit_price,
    (i.quantity * i.unit_price::DECIMAL(24, 2))::DECIMAL(18, 2) AS line_total,
    coalesce(sum(line_total) OVER (PARTITION BY o.order_id), 0)::DECIMAL(18, 2) AS order_total
FROM customer_orders o
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
LEFT JOIN lookup_codes status ON status.code_id = o.status_id
LEFT JOIN lookup_codes method ON method.code_id = o.payment_method_id
LEFT JOIN lookup_codes category ON category.code_id = p.category_id
