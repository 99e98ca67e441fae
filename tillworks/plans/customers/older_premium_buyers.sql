WITH ages AS (
    SELECT *, CASE WHEN date_of_birth <= DATE '2025-02-28'
        THEN (20250228 - strftime(date_of_birth, '%Y%m%d')::INT) // 10000 END AS age
    FROM customers
), sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), categories AS (
    SELECT product_id, code_name AS category_name
    FROM products
    JOIN lookup_codes ON code_id = category_id
)
SELECT customer_id, full_name, age
FROM ages
WHERE age > 40 AND customer_id IN (
    SELECT customer_id FROM sales JOIN categories USING (product_id) WHERE category_name = 'Premium'
)
