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
), changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, '') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
), timed AS (
    SELECT customer_id, product_id, order_id, coalesce((
        SELECT min(change_ts) FROM changes c
        WHERE c.order_id = d.order_id AND new_status = 'Delivered'
    ), order_ts) AS delivered_ts
    FROM deliveries d
)
SELECT review_id, order_id, delivered_ts,
    CASE
        WHEN order_id IS NOT NULL THEN 'after_delivery'
        WHEN is_eligible THEN 'before_delivery'
        ELSE 'no_delivery'
    END AS timing
FROM reviews r
LEFT JOIN timed t
    ON t.customer_id = r.customer_id AND t.product_id = r.product_id AND delivered_ts <= review_ts
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY delivered_ts DESC, order_id DESC) = 1
