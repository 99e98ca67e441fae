WITH changes AS (
    SELECT c.*, coalesce(code_name, '') AS new_status,
        new_status IN ('Delivered', 'Cancelled') AS is_final,
        row_number() OVER (PARTITION BY order_id ORDER BY change_ts, change_id) AS step
    FROM status_changes c
    LEFT JOIN lookup_codes ON code_id = new_status_id
), winners AS (
    SELECT order_id,
        coalesce(arg_min(new_status, step) FILTER (is_final), arg_max(new_status, step)) AS winner
    FROM changes
    GROUP BY order_id
), orders AS (
    SELECT o.*, coalesce(code_name, '') AS old_status,
        coalesce(if(old_status IN ('Delivered', 'Cancelled'), NULL, winner), old_status) AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes ON code_id = status_id
    LEFT JOIN winners USING (order_id)
), contents AS (
    SELECT order_id, list((product_id, units) ORDER BY product_id) AS content,
        sum(units)::BIGINT AS all_units
    FROM (SELECT order_id, product_id, sum(quantity) AS units FROM order_items GROUP BY ALL)
    GROUP BY order_id
), duplicates AS (
    SELECT order_id, all_units, lag(order_id) OVER alike AS previous_order_id, CASE
        WHEN status <> 'Pending' THEN 'not_pending'
        WHEN lag(status) OVER alike = 'Cancelled' THEN 'replacement'
        ELSE 'cancelled'
    END AS outcome
    FROM orders
    JOIN contents USING (order_id)
    WHERE customer_id IS NOT NULL
    WINDOW alike AS (PARTITION BY customer_id, content ORDER BY order_ts, order_id)
    QUALIFY order_ts <= lag(order_ts) OVER alike + INTERVAL 600 SECOND
)
SELECT order_id, previous_order_id, outcome,
    if(outcome = 'cancelled', all_units, 0) AS units_restored
FROM duplicates
