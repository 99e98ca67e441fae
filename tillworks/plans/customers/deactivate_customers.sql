WITH vetted AS (
    SELECT *,
        CASE
            WHEN NOT EXISTS (
                SELECT 1 FROM service_requests r
                WHERE r.request_type = 'deactivate_customer' AND r.customer_id = c.customer_id
            ) THEN 'not_requested'
            WHEN is_active THEN 'deactivated'
            ELSE 'already_inactive'
        END AS outcome
    FROM customers c
)
SELECT customer_id, is_active AND outcome <> 'deactivated' AS is_active,
    if(outcome = 'deactivated', DATE '2025-02-28', deactivated_on) AS deactivated_on, outcome
FROM vetted
