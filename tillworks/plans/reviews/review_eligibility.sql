WITH deliveries AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Delivered')
)
SELECT review_id, customer_id, product_id, EXISTS (
    SELECT 1 FROM deliveries d WHERE d.customer_id = r.customer_id AND d.product_id = r.product_id
) AS is_eligible
FROM review_submissions r
