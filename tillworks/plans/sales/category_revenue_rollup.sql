WITH sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), categories AS (
    SELECT product_id, code_name AS category_name
    FROM products
    JOIN lookup_codes ON code_id = category_id
), labelled AS (
    SELECT order_id, quantity, unit_price, strftime(order_ts, '%Y-%m') AS month,
        coalesce(category_name, 'Unknown') AS category,
        unnest(['month_category', 'month', 'category', 'total']) AS grain
    FROM sales
    LEFT JOIN categories USING (product_id)
)
SELECT grain,
    if(grain LIKE 'month%', month, 'All') AS order_month,
    if(grain LIKE '%category', category, 'All') AS category_name,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
    coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(18, 2) AS revenue
FROM labelled
GROUP BY 1, 2, 3
