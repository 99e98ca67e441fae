WITH codes AS (
    SELECT code_id FROM lookup_codes
), vetted_customers AS (
    SELECT DISTINCT *, CASE
        WHEN full_name IS NULL OR email IS NULL OR date_of_birth IS NULL THEN 'missing_value'
    END AS reason
    FROM customers
), vetted_suppliers AS (
    SELECT DISTINCT *, CASE WHEN supplier_name IS NULL THEN 'missing_value' END AS reason
    FROM suppliers
), vetted_products AS (
    SELECT DISTINCT *, CASE
        WHEN product_name IS NULL OR price IS NULL OR category_id IS NULL OR supplier_id IS NULL
            THEN 'missing_value'
        WHEN price <= 0 THEN 'check_failed'
        WHEN category_id NOT IN (FROM codes)
            OR supplier_id NOT IN (SELECT supplier_id FROM vetted_suppliers WHERE reason IS NULL)
            THEN 'no_parent'
    END AS reason
    FROM products
), loaded_customers AS (
    SELECT customer_id FROM vetted_customers WHERE reason IS NULL
), loaded_products AS (
    SELECT product_id FROM vetted_products WHERE reason IS NULL
), vetted_inventory AS (
    SELECT DISTINCT *, CASE
        WHEN stock_qty IS NULL THEN 'missing_value'
        WHEN product_id NOT IN (FROM loaded_products) THEN 'no_parent'
    END AS reason
    FROM inventory
), vetted_orders AS (
    SELECT DISTINCT *, CASE
        WHEN customer_id IS NULL OR payment_method_id IS NULL THEN 'missing_value'
        WHEN customer_id NOT IN (FROM loaded_customers)
            OR status_id NOT IN (FROM codes)
            OR payment_method_id NOT IN (FROM codes) THEN 'no_parent'
    END AS reason
    FROM customer_orders
), vetted_items AS (
    SELECT DISTINCT *, CASE
        WHEN unit_price IS NULL THEN 'missing_value'
        WHEN order_id NOT IN (SELECT order_id FROM vetted_orders WHERE reason IS NULL)
            OR product_id NOT IN (FROM loaded_products) THEN 'no_parent'
    END AS reason
    FROM order_items
), deliveries AS (
    SELECT DISTINCT customer_id, product_id
    FROM vetted_orders o
    JOIN vetted_items i USING (order_id)
    JOIN lookup_codes ON code_id = status_id
    WHERE i.reason IS NULL AND code_name = 'Delivered'
), vetted_reviews AS (
    SELECT DISTINCT r.*, CASE
        WHEN rating IS NULL OR r.customer_id IS NULL OR r.product_id IS NULL THEN 'missing_value'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'check_failed'
        WHEN r.customer_id NOT IN (FROM loaded_customers)
            OR r.product_id NOT IN (FROM loaded_products) THEN 'no_parent'
        WHEN d.customer_id IS NULL THEN 'not_eligible'
    END AS reason
    FROM review_submissions r
    LEFT JOIN deliveries d ON d.customer_id = r.customer_id AND d.product_id = r.product_id
), outcomes (table_name, reason) AS (
    SELECT 'customers', reason FROM vetted_customers
    UNION ALL SELECT 'lookup_codes', NULL FROM codes
    UNION ALL SELECT 'suppliers', reason FROM vetted_suppliers
    UNION ALL SELECT 'products', reason FROM vetted_products
    UNION ALL SELECT 'inventory', reason FROM vetted_inventory
    UNION ALL SELECT 'customer_orders', reason FROM vetted_orders
    UNION ALL SELECT 'order_items', reason FROM vetted_items
    UNION ALL SELECT 'review_submissions', reason FROM vetted_reviews
)
SELECT table_name, coalesce(reason, 'loaded') AS outcome, count(*) AS row_count
FROM outcomes
GROUP BY 1, 2
