WITH newest AS (
    SELECT *
    FROM legacy_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_ts DESC NULLS LAST, record_id DESC
    ) = 1
)
SELECT customer_id,
    coalesce(c.full_name, n.full_name) AS full_name,
    coalesce(c.email, n.email) AS email,
    coalesce(c.phone, n.phone) AS phone,
    coalesce(c.date_of_birth, n.date_of_birth) AS date_of_birth,
    coalesce(c.registered_on, DATE '2025-02-28') AS registered_on,
    coalesce(c.is_active, false) AS is_active,
    CASE
        WHEN c.customer_id IS NULL THEN 'inserted'
        WHEN (c.full_name IS NULL AND n.full_name IS NOT NULL)
            OR (c.email IS NULL AND n.email IS NOT NULL)
            OR (c.phone IS NULL AND n.phone IS NOT NULL)
            OR (c.date_of_birth IS NULL AND n.date_of_birth IS NOT NULL) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM customers c
FULL JOIN newest n USING (customer_id)
