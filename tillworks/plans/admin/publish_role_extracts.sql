WITH analyst_customers AS (
    SELECT customer_id, date_of_birth FROM customers WHERE is_active
), analyst_orders AS (
    SELECT order_id, customer_id, order_ts
    FROM customer_orders SEMI JOIN analyst_customers USING (customer_id)
), warehouse_items AS (
    SELECT order_id, line_no, product_id, quantity
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Pending')
), support_customers AS (
    SELECT customer_id, full_name, email, is_active FROM customers
), measured (role_name, table_name, column_name, counts) AS (
    SELECT 'analyst', 'customers', *
    FROM (SELECT [count(*), count(DISTINCT COLUMNS(*))] FROM analyst_customers)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'analyst', 'customer_orders', *
    FROM (SELECT [count(*), count(DISTINCT COLUMNS(*))] FROM analyst_orders)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'warehouse', 'inventory', *
    FROM (SELECT [count(*), count(DISTINCT COLUMNS(*))] FROM inventory)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'warehouse', 'order_items', *
    FROM (SELECT [count(*), count(DISTINCT COLUMNS(*))] FROM warehouse_items)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'support', 'customers', *
    FROM (SELECT [count(*), count(DISTINCT COLUMNS(*))] FROM support_customers)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT role_name, table_name, column_name, counts[1] AS row_count, counts[2] AS distinct_values
FROM measured
