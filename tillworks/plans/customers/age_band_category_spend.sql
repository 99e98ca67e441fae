WITH ages AS (
    SELECT *, CASE WHEN date_of_birth <= DATE '2025-02-28'
        THEN (20250228 - strftime(date_of_birth, '%Y%m%d')::INT) // 10000 END AS age
    FROM customers
), sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), categories AS (
    SELECT product_id, code_name AS category_name
    FROM products
    JOIN lookup_codes ON code_id = category_id
), spend AS (
    SELECT
        CASE
            WHEN age <= 25 THEN 'up_to_25'
            WHEN age <= 40 THEN '26_to_40'
            WHEN age <= 60 THEN '41_to_60'
            WHEN age > 60 THEN 'over_60'
            ELSE 'unknown'
        END AS age_band,
        coalesce(category_name, 'Unknown') AS category_name,
        count(DISTINCT customer_id) AS buyers,
        coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(18, 2) AS revenue
    FROM sales
    JOIN ages USING (customer_id)
    LEFT JOIN categories USING (product_id)
    GROUP BY 1, 2
)
SELECT *,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY age_band), 0)::DOUBLE AS band_share
FROM spend
