WITH sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), revenues AS (
    SELECT product_id,
        coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(18, 2) AS revenue
    FROM products
    LEFT JOIN sales USING (product_id)
    GROUP BY product_id
), ranked AS (
    SELECT product_id, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS to_here,
        sum(revenue) OVER () AS total
    FROM revenues
    WHERE revenue > 0
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place, to_here::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN place IS NULL THEN 'none'
        WHEN (to_here - revenue) * 100 < total * 80 THEN 'A'
        WHEN (to_here - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM revenues
LEFT JOIN ranked USING (product_id)
