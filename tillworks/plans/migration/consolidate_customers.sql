WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY list_position(['webshop', 'store', 'phone_desk'], source_system) NULLS LAST,
            updated_ts DESC NULLS LAST, record_id DESC
    ) AS place
    FROM legacy_customers
    WHERE customer_id IS NOT NULL
)
SELECT customer_id,
    arg_min(full_name, place) FILTER (trim(full_name, ' ') <> '') AS full_name,
    arg_min(email, place) FILTER (trim(email, ' ') <> '') AS email,
    arg_min(phone, place) FILTER (trim(phone, ' ') <> '') AS phone,
    arg_min(date_of_birth, place) AS date_of_birth,
    count(DISTINCT record_id) AS record_count,
    count(DISTINCT source_system) AS source_count
FROM ranked
GROUP BY customer_id
