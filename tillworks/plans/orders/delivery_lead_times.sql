WITH closings AS (
    SELECT c.*, s.code_name AS new_status
    FROM status_changes c
    JOIN lookup_codes s ON s.code_id = c.new_status_id
    WHERE s.code_name IN ('Delivered', 'Cancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_ts, change_id) = 1
), lead_times AS (
    SELECT date_trunc('week', order_ts)::DATE AS order_week,
        coalesce(m.code_name, 'Unknown') AS method_name,
        (epoch_us(change_ts) - epoch_us(order_ts)) / 3.6e9 AS hours
    FROM customer_orders
    JOIN closings USING (order_id)
    LEFT JOIN lookup_codes m ON m.code_id = payment_method_id
    WHERE new_status = 'Delivered' AND change_ts >= order_ts
)
SELECT order_week, method_name, count(*) AS order_count, avg(hours) AS mean_hours,
    list(hours ORDER BY hours)[(count(*) * 50 + 99) // 100] AS median_hours,
    list(hours ORDER BY hours)[(count(*) * 90 + 99) // 100] AS p90_hours
FROM lead_times
GROUP BY order_week, method_name
