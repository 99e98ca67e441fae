WITH sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), baskets AS (
    SELECT DISTINCT order_id, product_id FROM sales
), sets_of_1 AS (
    SELECT order_id, [product_id] AS product_ids FROM baskets
), sets_of_2 AS (
    SELECT s.order_id, list_append(s.product_ids, b.product_id) AS product_ids
    FROM sets_of_1 s
    JOIN baskets b ON b.order_id = s.order_id AND b.product_id > s.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, b.product_id) >= 10
), sets_of_3 AS (
    SELECT s.order_id, list_append(s.product_ids, b.product_id) AS product_ids
    FROM sets_of_2 s
    JOIN baskets b ON b.order_id = s.order_id AND b.product_id > s.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, b.product_id) >= 10
), sets_of_4 AS (
    SELECT s.order_id, list_append(s.product_ids, b.product_id) AS product_ids
    FROM sets_of_3 s
    JOIN baskets b ON b.order_id = s.order_id AND b.product_id > s.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, b.product_id) >= 10
), sets_of_5 AS (
    SELECT s.order_id, list_append(s.product_ids, b.product_id) AS product_ids
    FROM sets_of_4 s
    JOIN baskets b ON b.order_id = s.order_id AND b.product_id > s.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, b.product_id) >= 10
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS order_count
FROM (FROM sets_of_2 UNION ALL FROM sets_of_3 UNION ALL FROM sets_of_4 UNION ALL FROM sets_of_5)
GROUP BY product_ids
