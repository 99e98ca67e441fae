WITH sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), baskets AS (
    SELECT DISTINCT order_id, product_id FROM sales
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM baskets
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM counted a
JOIN counted b ON b.order_id = a.order_id AND b.product_id > a.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 3
