WITH findings (table_name, row_id, line_no, finding) AS (
    SELECT 'customers', customer_id, 0, 'born_after_registering'
    FROM customers WHERE date_of_birth > registered_on
    UNION ALL
    SELECT 'customers', customer_id, 0, 'closed_before_registering'
    FROM customers WHERE deactivated_on < registered_on
    UNION ALL
    SELECT 'customers', customer_id, 0, 'closed_without_date'
    FROM customers WHERE NOT is_active AND deactivated_on IS NULL
    UNION ALL
    SELECT 'customers', customer_id, 0, 'active_with_closing_date'
    FROM customers WHERE is_active AND deactivated_on IS NOT NULL
    UNION ALL
    SELECT 'inventory', product_id, 0, 'oversold'
    FROM inventory WHERE stock_qty < 0
    UNION ALL
    SELECT 'customer_orders', order_id, 0, 'no_lines'
    FROM customer_orders ANTI JOIN order_items USING (order_id)
    UNION ALL
    SELECT 'customer_orders', order_id, 0, 'placed_before_registering'
    FROM customer_orders JOIN customers USING (customer_id) WHERE order_ts::DATE < registered_on
    UNION ALL
    SELECT 'customer_orders', order_id, 0, 'placed_after_closing'
    FROM customer_orders JOIN customers USING (customer_id)
    WHERE NOT is_active AND order_ts::DATE > deactivated_on
    UNION ALL
    SELECT 'order_items', order_id, line_no, 'quantity_not_positive'
    FROM order_items WHERE quantity <= 0
    UNION ALL
    SELECT 'order_items', order_id, line_no, 'charged_above_list_price'
    FROM order_items JOIN products USING (product_id) WHERE unit_price > price
)
SELECT * FROM findings
