WITH lines AS (
    SELECT order_id, product_id, quantity * unit_price AS amount,
        o.customer_id, status_id, payment_method_id, category_id, p.supplier_id,
        CASE
            WHEN o.order_id IS NULL THEN 'absent'
            WHEN o.customer_id IS NULL OR payment_method_id IS NULL THEN 'missing_value'
        END AS order_fault,
        CASE
            WHEN c.customer_id IS NULL THEN 'absent'
            WHEN full_name IS NULL OR email IS NULL OR date_of_birth IS NULL THEN 'missing_value'
        END AS customer_fault,
        CASE
            WHEN p.product_id IS NULL THEN 'absent'
            WHEN product_name IS NULL OR price IS NULL OR category_id IS NULL
                OR p.supplier_id IS NULL THEN 'missing_value'
            WHEN price <= 0 THEN 'check_failed'
        END AS product_fault,
        CASE
            WHEN s.supplier_id IS NULL THEN 'absent'
            WHEN supplier_name IS NULL THEN 'missing_value'
        END AS supplier_fault
    FROM order_items
    LEFT JOIN customer_orders o USING (order_id)
    LEFT JOIN products p USING (product_id)
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
    WHERE unit_price IS NOT NULL
), codes_used (code_id, amount) AS (
    SELECT unnest([status_id, payment_method_id]), amount FROM lines WHERE order_fault IS NULL
    UNION ALL SELECT category_id, amount FROM lines WHERE product_fault IS NULL
), causes (table_name, row_id, reason, amount) AS (
    SELECT 'customer_orders', order_id, order_fault, amount FROM lines
    UNION ALL
    SELECT 'products', product_id, product_fault, amount FROM lines
    UNION ALL
    SELECT 'customers', customer_id, customer_fault, amount FROM lines WHERE order_fault IS NULL
    UNION ALL
    SELECT 'suppliers', supplier_id, supplier_fault, amount FROM lines WHERE product_fault IS NULL
    UNION ALL
    SELECT 'lookup_codes', code_id, 'absent', amount
    FROM codes_used ANTI JOIN lookup_codes USING (code_id)
)
SELECT table_name, row_id, reason, count(*) AS blocked_lines,
    sum(amount)::DECIMAL(18, 2) AS blocked_value
FROM causes
WHERE reason IS NOT NULL
GROUP BY table_name, row_id, reason
