WITH ages AS (
    SELECT *, CASE WHEN date_of_birth <= DATE '2025-02-28'
        THEN (20250228 - strftime(date_of_birth, '%Y%m%d')::INT) // 10000 END AS age
    FROM customers
), totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(24, 2)) AS total
    FROM order_items
    GROUP BY order_id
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
)
SELECT a.customer_id, age, count(order_id) AS order_count,
    coalesce(sum(total), 0)::DECIMAL(18, 2) AS ordered_value,
    (SELECT count(*) FROM reviews r WHERE r.customer_id = a.customer_id AND is_eligible)
        AS eligible_reviews
FROM ages a
LEFT JOIN customer_orders o ON o.customer_id = a.customer_id
LEFT JOIN totals USING (order_id)
GROUP BY a.customer_id, age
