WITH centred AS (
    SELECT product_id, coalesce(code_name, 'Unknown') AS category_name,
        ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM order_items
    JOIN customer_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN lookup_codes ON code_id = category_id
    WHERE quantity > 0 AND unit_price > 0
        AND status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY min(unit_price) OVER product < max(unit_price) OVER product
), slopes AS (
    SELECT category_name, sum(x * y) / sum(x * x) AS elasticity FROM centred GROUP BY ALL
)
SELECT category_name, count(DISTINCT product_id) AS product_count, count(*) AS line_count, elasticity,
    sqrt(
        sum(pow(y - elasticity * x, 2)) / nullif(line_count - product_count - 1, 0) / sum(x * x)
    ) AS standard_error
FROM centred
JOIN slopes USING (category_name)
GROUP BY category_name, elasticity
