WITH texts AS (
    SELECT DISTINCT review_id, product_id, customer_id, review_ts,
        trim(regexp_replace(lower(review_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS text
    FROM review_submissions
    WHERE customer_id IS NOT NULL
)
SELECT r.review_id, r.product_id, r.customer_id, count(*) AS echo_count,
    count(DISTINCT e.customer_id) AS account_count
FROM texts r
JOIN texts e ON e.product_id = r.product_id AND e.text = r.text
    AND e.review_ts BETWEEN r.review_ts - INTERVAL 24 HOUR AND r.review_ts + INTERVAL 24 HOUR
WHERE r.text <> ''
GROUP BY r.review_id, r.product_id, r.customer_id
HAVING account_count >= 3
