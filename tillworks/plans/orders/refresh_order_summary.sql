WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, '') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
), winners AS (
    SELECT *, new_status IN ('Delivered', 'Cancelled') AS closes
    FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY closes DESC, if(closes, change_ts, NULL), if(closes, change_id, NULL),
            change_ts DESC, change_id DESC
    ) = 1
), totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(24, 2)) AS total
    FROM order_items
    GROUP BY order_id
)
SELECT order_ts::DATE AS order_day, coalesce(w.new_status_id, o.status_id) AS status_id,
    count(*) AS order_count, coalesce(sum(total), 0)::DECIMAL(18, 2) AS order_value
FROM orders o
LEFT JOIN totals USING (order_id)
LEFT JOIN winners w ON w.order_id = o.order_id AND o.status NOT IN ('Delivered', 'Cancelled')
GROUP BY 1, 2
