SELECT DISTINCT record_id, customer_id, CASE
    WHEN length(plain_password) < 8 THEN 'too_short'
    WHEN EXISTS (
        FROM unnest(string_split(lower(full_name), ' ')) AS words (word)
        WHERE length(word) >= 4 AND contains(lower(plain_password), word)
    ) THEN 'own_name'
    WHEN count(DISTINCT customer_id) OVER (PARTITION BY plain_password) >= 3 THEN 'common'
END AS weakness
FROM legacy_customers
WHERE plain_password IS NOT NULL
QUALIFY weakness IS NOT NULL
