WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), placed AS (
    SELECT customer_id, order_ts, min(order_ts) OVER (PARTITION BY customer_id) AS first_ts
    FROM orders
    WHERE customer_id IS NOT NULL AND status <> 'Cancelled'
), active AS (
    SELECT strftime(first_ts, '%Y-%m') AS cohort_month,
        date_diff('month', date_trunc('month', first_ts), date_trunc('month', order_ts))::INT
            AS months_since,
        count(DISTINCT customer_id) AS active_customers
    FROM placed
    GROUP BY 1, 2
)
SELECT a.*, s.active_customers AS cohort_size, a.active_customers / s.active_customers AS retention
FROM active a
JOIN active s ON s.cohort_month = a.cohort_month AND s.months_since = 0
