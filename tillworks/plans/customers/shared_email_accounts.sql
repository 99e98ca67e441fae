WITH accounts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS email, is_active, registered_on FROM customers
)
SELECT customer_id, email, count(*) OVER (PARTITION BY email) AS account_count,
    first_value(customer_id) OVER (
        PARTITION BY email ORDER BY is_active DESC, registered_on, customer_id
    ) AS keep_customer_id
FROM accounts
WHERE email <> ''
QUALIFY account_count > 1
