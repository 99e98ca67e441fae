WITH searches AS (
    SELECT DISTINCT request_id, customer_id, requested_ts,
        nullif(lower(trim(search_term, ' ')), '') AS term
    FROM service_requests
    WHERE request_type = 'search'
), conversions AS (
    SELECT request_id, order_id,
        (epoch_us(order_ts) - epoch_us(requested_ts)) / 1e6 AS seconds_to_order
    FROM searches
    JOIN customer_orders USING (customer_id)
    JOIN order_items USING (order_id)
    JOIN products USING (product_id)
    WHERE order_ts BETWEEN requested_ts AND requested_ts + INTERVAL 24 HOUR
        AND contains(lower(product_name), term)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY order_ts, order_id) = 1
)
SELECT request_id, customer_id, term, order_id, seconds_to_order
FROM searches
LEFT JOIN conversions USING (request_id)
WHERE customer_id IS NOT NULL AND term IS NOT NULL
