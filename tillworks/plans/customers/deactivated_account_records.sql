WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(24, 2)) AS total
    FROM order_items
    GROUP BY order_id
)
SELECT c.customer_id, deactivated_on, count(order_id) AS order_count,
    max(order_ts) AS last_order_ts,
    coalesce(sum(total), 0)::DECIMAL(18, 2) AS ordered_value,
    count(*) FILTER (status NOT IN ('Delivered', 'Cancelled')) AS open_orders,
    CASE WHEN deactivated_on IS NOT NULL
        THEN count(*) FILTER (order_ts::DATE > deactivated_on) END AS orders_after,
    (SELECT count(DISTINCT review_id) FROM review_submissions r WHERE r.customer_id = c.customer_id)
        AS review_count
FROM customers c
LEFT JOIN orders o ON o.customer_id = c.customer_id
LEFT JOIN totals USING (order_id)
WHERE NOT is_active
GROUP BY c.customer_id, deactivated_on
