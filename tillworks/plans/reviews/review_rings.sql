WITH RECURSIVE reviews AS (
    SELECT DISTINCT review_id, product_id, customer_id, review_ts,
        trim(regexp_replace(lower(review_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS wording
    FROM review_submissions
    WHERE customer_id IS NOT NULL AND wording <> ''
), copies AS (
    SELECT r.review_id, r.product_id, r.wording, r.customer_id, r.review_ts
    FROM reviews r
    JOIN reviews echo USING (product_id, wording)
    WHERE echo.review_ts BETWEEN r.review_ts - INTERVAL 24 HOUR AND r.review_ts + INTERVAL 24 HOUR
    GROUP BY ALL
    HAVING count(DISTINCT echo.customer_id) >= 3
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other_id
    FROM copies a
    JOIN copies b USING (product_id, wording)
    WHERE b.review_ts BETWEEN a.review_ts - INTERVAL 24 HOUR AND a.review_ts + INTERVAL 24 HOUR
), reached AS (
    FROM links
    UNION
    SELECT r.customer_id, l.other_id FROM reached r JOIN links l ON l.customer_id = r.other_id
)
SELECT customer_id, copied_reviews, min(other_id) AS ring_id, count(*) AS ring_size
FROM (SELECT customer_id, count(*) AS copied_reviews FROM copies GROUP BY customer_id)
JOIN reached USING (customer_id)
GROUP BY customer_id, copied_reviews
