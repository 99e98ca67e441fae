WITH words AS (
    SELECT product_id, word, count(*) OVER (PARTITION BY product_id) AS size
    FROM (
        SELECT DISTINCT product_id, unnest(string_split(lower(product_name), ' ')) AS word
        FROM products
    )
    WHERE word <> ''
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a
JOIN words b ON b.word = a.word AND b.product_id > a.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 4
