WITH ages AS (
    SELECT *, CASE WHEN date_of_birth <= DATE '2025-02-28'
        THEN (20250228 - strftime(date_of_birth, '%Y%m%d')::INT) // 10000 END AS age
    FROM customers
)
SELECT customer_id, date_of_birth, age FROM ages
