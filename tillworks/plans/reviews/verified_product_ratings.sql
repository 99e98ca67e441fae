WITH deliveries AS (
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
SELECT p.product_id,
    count(*) FILTER (is_eligible) AS verified_count,
    avg(rating) FILTER (is_eligible) AS verified_mean,
    [
        count(*) FILTER (is_eligible AND rating = 1),
        count(*) FILTER (is_eligible AND rating = 2),
        count(*) FILTER (is_eligible AND rating = 3),
        count(*) FILTER (is_eligible AND rating = 4),
        count(*) FILTER (is_eligible AND rating = 5)
    ] AS star_counts,
    count(*) FILTER (NOT is_eligible) AS unverified_count,
    avg(rating) FILTER (NOT is_eligible) AS unverified_mean
FROM products p
LEFT JOIN reviews r ON r.product_id = p.product_id AND rating BETWEEN 1 AND 5
GROUP BY p.product_id
