WITH daily AS (
    SELECT product_id, order_ts::DATE AS day, unit_price
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE unit_price > 0
    GROUP BY product_id, day, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY count(*) DESC, unit_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
        - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY day) AS run
    FROM daily
)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*) AS selling_days,
    unit_price, unit_price < price AS below_list
FROM runs
LEFT JOIN products USING (product_id)
GROUP BY product_id, unit_price, run, price
