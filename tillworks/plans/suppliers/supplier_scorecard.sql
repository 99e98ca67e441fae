WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), deliveries AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Delivered')
), reviews AS (
    SELECT DISTINCT r.*, EXISTS (
        SELECT 1 FROM deliveries d
        WHERE d.customer_id = r.customer_id AND d.product_id = r.product_id
    ) AS is_eligible
    FROM review_submissions r
), trade AS (
    SELECT supplier_id, count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (status = 'Cancelled') AS cancelled,
        sum(quantity * unit_price::DECIMAL(24, 2)) FILTER (status <> 'Cancelled') AS revenue
    FROM order_items
    JOIN orders USING (order_id)
    JOIN products USING (product_id)
    GROUP BY supplier_id
), ratings AS (
    SELECT supplier_id, count(*) AS reviews, avg(rating) AS mean_rating
    FROM reviews
    JOIN products USING (product_id)
    WHERE is_eligible AND rating BETWEEN 1 AND 5
    GROUP BY supplier_id
)
SELECT supplier_id,
    (SELECT count(*) FROM products p WHERE p.supplier_id = s.supplier_id) AS product_count,
    coalesce(t.orders, 0) AS order_count, coalesce(t.cancelled, 0) AS cancelled_orders,
    coalesce(t.revenue, 0)::DECIMAL(18, 2) AS revenue,
    coalesce(r.reviews, 0) AS review_count, r.mean_rating
FROM suppliers s
LEFT JOIN trade t USING (supplier_id)
LEFT JOIN ratings r USING (supplier_id)
