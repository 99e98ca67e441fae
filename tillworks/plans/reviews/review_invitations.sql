WITH deliveries AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Delivered')
)
SELECT customer_id, product_id, count(DISTINCT order_id) AS delivered_orders,
    last(order_id ORDER BY order_ts, order_id) AS last_order_id, max(order_ts) AS last_order_ts
FROM deliveries d
JOIN customers USING (customer_id)
JOIN products USING (product_id)
WHERE is_active AND NOT EXISTS (
    SELECT 1 FROM review_submissions r
    WHERE r.customer_id = d.customer_id AND r.product_id = d.product_id AND rating BETWEEN 1 AND 5
)
GROUP BY customer_id, product_id
