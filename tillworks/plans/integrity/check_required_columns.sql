WITH checked (table_name, row_id, line_no, missing) AS (
    SELECT 'customers', customer_id, 0, [
        if(full_name IS NULL, 'full_name', NULL),
        if(email IS NULL, 'email', NULL),
        if(date_of_birth IS NULL, 'date_of_birth', NULL)
    ] FROM customers
    UNION ALL
    SELECT 'suppliers', supplier_id, 0, [
        if(supplier_name IS NULL, 'supplier_name', NULL)
    ] FROM suppliers
    UNION ALL
    SELECT 'products', product_id, 0, [
        if(product_name IS NULL, 'product_name', NULL),
        if(category_id IS NULL, 'category_id', NULL),
        if(supplier_id IS NULL, 'supplier_id', NULL),
        if(price IS NULL, 'price', NULL)
    ] FROM products
    UNION ALL
    SELECT 'inventory', product_id, 0, [
        if(stock_qty IS NULL, 'stock_qty', NULL)
    ] FROM inventory
    UNION ALL
    SELECT 'customer_orders', order_id, 0, [
        if(customer_id IS NULL, 'customer_id', NULL),
        if(payment_method_id IS NULL, 'payment_method_id', NULL)
    ] FROM customer_orders
    UNION ALL
    SELECT 'order_items', order_id, line_no, [
        if(unit_price IS NULL, 'unit_price', NULL)
    ] FROM order_items
)
SELECT table_name, row_id, line_no,
    'missing_' || [name FOR name IN missing IF name IS NOT NULL][1] AS reason,
    list_count(missing)::INT AS missing_count
FROM checked
WHERE list_count(missing) > 0
