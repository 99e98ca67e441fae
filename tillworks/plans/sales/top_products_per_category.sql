WITH sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), categories AS (
    SELECT product_id, code_name AS category_name
    FROM products
    JOIN lookup_codes ON code_id = category_id
), monthly AS (
    SELECT date_trunc('month', order_ts) AS month, category_name, product_id,
        sum(quantity)::BIGINT AS units,
        coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(18, 2) AS revenue
    FROM sales
    JOIN categories USING (product_id)
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY month, category_name ORDER BY revenue DESC, product_id
    )::INT AS place
    FROM monthly
)
SELECT strftime(r.month, '%Y-%m') AS order_month, r.category_name, r.place, r.product_id,
    r.units, r.revenue, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.product_id = r.product_id AND p.month = r.month - INTERVAL 1 MONTH
WHERE r.place <= 10
