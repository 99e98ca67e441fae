WITH deliveries AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Delivered')
), categories AS (
    SELECT product_id, code_name AS category_name
    FROM products
    JOIN lookup_codes ON code_id = category_id
)
SELECT count(DISTINCT order_id) AS order_count
FROM deliveries
JOIN categories USING (product_id)
WHERE category_name = 'Electronics'
