WITH sales AS (
    SELECT *
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled')
), recent AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM sales
    WHERE order_ts::DATE BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
    GROUP BY product_id
), stocked AS (
    SELECT product_id, supplier_id, coalesce(stock_qty, 0) AS stock_qty,
        coalesce(units, 0) AS units_sold
    FROM products
    LEFT JOIN inventory USING (product_id)
    LEFT JOIN recent USING (product_id)
)
SELECT *, CASE WHEN units_sold > 0 THEN stock_qty * 28 / units_sold END AS days_of_cover,
    greatest(units_sold - stock_qty, 0) AS reorder_qty
FROM stocked
