WITH sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), categories AS (
    SELECT product_id, code_name AS category_name
    FROM products
    JOIN lookup_codes ON code_id = category_id
)
SELECT order_ts::DATE AS order_day, coalesce(category_name, 'Unknown') AS category_name,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
    coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(18, 2) AS revenue
FROM sales
LEFT JOIN categories USING (product_id)
GROUP BY 1, 2
