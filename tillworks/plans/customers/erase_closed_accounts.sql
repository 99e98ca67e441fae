SELECT customer_id, deactivated_on, CASE
    WHEN deactivated_on IS NULL THEN 'no_closing_date'
    WHEN DATE '2025-02-28' - deactivated_on < 365 THEN 'retained'
    WHEN customer_id IN (
        SELECT customer_id
        FROM customer_orders
        LEFT JOIN lookup_codes ON code_id = status_id
        WHERE coalesce(code_name, '') NOT IN ('Delivered', 'Cancelled')
    ) THEN 'open_orders'
    ELSE 'erased'
END AS outcome
FROM customers
WHERE NOT is_active
