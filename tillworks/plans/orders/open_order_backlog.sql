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
), spans AS (
    SELECT order_ts::DATE AS opens,
        if(change_ts IS NULL, DATE 'infinity', greatest(change_ts, order_ts)::DATE) AS closes
    FROM orders
    LEFT JOIN closings USING (order_id)
    WHERE change_ts IS NOT NULL OR status NOT IN ('Delivered', 'Cancelled')
), days AS (
    SELECT unnest(generate_series(DATE '2024-09-01', DATE '2025-02-28', INTERVAL 1 DAY))::DATE
        AS report_day
)
SELECT report_day,
    count(*) FILTER (opens = report_day) AS opened,
    count(*) FILTER (closes = report_day) AS closed,
    count(*) FILTER (closes > report_day) AS backlog,
    count(*) FILTER (closes > report_day AND opens <= report_day - 7) AS overdue
FROM days
LEFT JOIN spans ON report_day BETWEEN opens AND closes
GROUP BY report_day
