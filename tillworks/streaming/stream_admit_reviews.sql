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
), vetted AS (
    SELECT *, is_eligible AND coalesce(rating BETWEEN 1 AND 5, false) AS admitted FROM reviews
)
SELECT product_id,
    count(*) FILTER (admitted) AS admitted_count,
    count(*) FILTER (NOT admitted) AS rejected_count,
    avg(rating) FILTER (admitted) AS mean_rating,
    max(review_ts) FILTER (admitted) AS last_review_ts
FROM vetted
WHERE product_id IS NOT NULL
GROUP BY product_id
