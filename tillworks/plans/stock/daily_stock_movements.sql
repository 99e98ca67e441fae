WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, '') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
), closings AS (
    SELECT c.*, s.code_name AS new_status
    FROM status_changes c
    JOIN lookup_codes s ON s.code_id = c.new_status_id
    WHERE s.code_name IN ('Delivered', 'Cancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_ts, change_id) = 1
), returns AS (
    SELECT order_id, change_ts::DATE AS day
    FROM orders
    JOIN closings USING (order_id)
    WHERE status NOT IN ('Delivered', 'Cancelled') AND new_status = 'Cancelled'
    UNION ALL
    SELECT o.order_id, coalesce(min(change_ts), order_ts)::DATE
    FROM orders o
    LEFT JOIN changes c ON c.order_id = o.order_id AND new_status = 'Cancelled'
    WHERE status = 'Cancelled'
    GROUP BY o.order_id, order_ts
), movements AS (
    SELECT product_id, order_ts::DATE AS movement_day, quantity AS gone, 0 AS back
    FROM order_items JOIN orders USING (order_id)
    UNION ALL
    SELECT product_id, day, 0, quantity
    FROM order_items JOIN returns USING (order_id)
)
SELECT product_id, movement_day, sum(gone)::BIGINT AS units_out, sum(back)::BIGINT AS units_back,
    (sum(sum(gone) - sum(back)) OVER (PARTITION BY product_id ORDER BY movement_day))::BIGINT
        AS net_out_to_date
FROM movements
GROUP BY product_id, movement_day
