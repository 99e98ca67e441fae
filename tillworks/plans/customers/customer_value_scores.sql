WITH sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), buyers AS (
    SELECT customer_id, (DATE '2025-02-28' - max(order_ts)::DATE)::INT AS recency_days,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(18, 2) AS revenue
    FROM sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS value_score
FROM buyers
