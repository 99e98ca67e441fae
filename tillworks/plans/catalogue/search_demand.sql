WITH searches AS (
    SELECT DISTINCT request_id, customer_id, requested_ts,
        nullif(lower(trim(search_term, ' ')), '') AS term
    FROM service_requests
    WHERE request_type = 'search'
), terms AS (
    SELECT term, count(*) AS search_count FROM searches WHERE term IS NOT NULL GROUP BY term
), names AS MATERIALIZED (
    SELECT product_id, price, lower(product_name) AS name FROM products
)
SELECT term, search_count, count(product_id) AS match_count,
    first(product_id ORDER BY price, product_id) FILTER (price > 0) AS cheapest_product_id
FROM terms
LEFT JOIN names ON contains(name, term)
GROUP BY term, search_count
