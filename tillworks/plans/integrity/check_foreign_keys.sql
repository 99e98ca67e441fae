WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'products', 'category_id', category_id
    FROM products ANTI JOIN lookup_codes ON code_id = category_id
    UNION ALL
    SELECT 'products', 'supplier_id', supplier_id
    FROM products ANTI JOIN suppliers USING (supplier_id)
    UNION ALL
    SELECT 'inventory', 'product_id', product_id
    FROM inventory ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'customer_orders', 'customer_id', customer_id
    FROM customer_orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'customer_orders', 'status_id', status_id
    FROM customer_orders ANTI JOIN lookup_codes ON code_id = status_id
    UNION ALL
    SELECT 'customer_orders', 'payment_method_id', payment_method_id
    FROM customer_orders ANTI JOIN lookup_codes ON code_id = payment_method_id
    UNION ALL
    SELECT 'order_items', 'order_id', order_id
    FROM order_items ANTI JOIN customer_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', product_id
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'review_submissions', 'customer_id', customer_id
    FROM review_submissions ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'review_submissions', 'product_id', product_id
    FROM review_submissions ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'status_changes', 'order_id', order_id
    FROM status_changes ANTI JOIN customer_orders USING (order_id)
    UNION ALL
    SELECT 'status_changes', 'new_status_id', new_status_id
    FROM status_changes ANTI JOIN lookup_codes ON code_id = new_status_id
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY table_name, column_name, missing_id
