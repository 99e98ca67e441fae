SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS place, product_id,
    count(*) AS line_count, (SELECT count(*) FROM order_items) AS total_lines
FROM order_items
GROUP BY product_id
QUALIFY place <= 20
