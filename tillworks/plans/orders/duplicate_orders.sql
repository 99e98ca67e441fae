WITH contents AS (
    SELECT order_id, list((product_id, units) ORDER BY product_id) AS content
    FROM (SELECT order_id, product_id, sum(quantity) AS units FROM order_items GROUP BY ALL)
    GROUP BY order_id
)
SELECT order_id, customer_id, lag(order_id) OVER alike AS previous_order_id,
    (epoch_us(order_ts) - epoch_us(lag(order_ts) OVER alike)) / 1e6 AS gap_seconds
FROM customer_orders
JOIN contents USING (order_id)
WHERE customer_id IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, content ORDER BY order_ts, order_id)
QUALIFY gap_seconds <= 600
