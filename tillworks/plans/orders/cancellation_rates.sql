WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), closings AS (
    SELECT c.*, s.code_name AS new_status
    FROM status_changes c
    JOIN lookup_codes s ON s.code_id = c.new_status_id
    WHERE s.code_name IN ('Delivered', 'Cancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_ts, change_id) = 1
), totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(24, 2)) AS total
    FROM order_items
    GROUP BY order_id
), vetted AS (
    SELECT strftime(order_ts, '%Y-%m') AS order_month,
        coalesce(m.code_name, 'Unknown') AS method_name,
        status = 'Cancelled' OR (status <> 'Delivered' AND new_status = 'Cancelled') AS cancelled,
        total
    FROM orders
    LEFT JOIN closings USING (order_id)
    LEFT JOIN totals USING (order_id)
    LEFT JOIN lookup_codes m ON m.code_id = payment_method_id
)
SELECT order_month, method_name, count(*) AS order_count,
    count(*) FILTER (cancelled) AS cancelled_count,
    cancelled_count / order_count AS cancel_rate,
    coalesce(sum(total) FILTER (cancelled), 0)::DECIMAL(18, 2) AS cancelled_value
FROM vetted
GROUP BY order_month, method_name
