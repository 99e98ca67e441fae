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
SELECT review_id, customer_id, product_id, rating,
    (SELECT count(*) FROM review_submissions s WHERE s.review_id = r.review_id) AS copies,
    CASE
        WHEN rating IS NULL THEN 'missing_rating'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
        WHEN NOT is_eligible THEN 'not_eligible'
        ELSE 'admitted'
    END AS outcome
FROM reviews r
