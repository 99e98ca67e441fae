WITH calls AS (
    SELECT DISTINCT * FROM service_requests
), updates AS (
    SELECT request_id, request_type, supplier_id, patch, s AS stored,
        CASE
            WHEN s.supplier_id IS NULL THEN 'not_found'
            WHEN trim(patch.supplier_name, ' ') = '' THEN 'blank_name'
        END AS refusal
    FROM calls
    LEFT JOIN suppliers s USING (supplier_id)
    WHERE request_type = 'update_supplier'
), compared AS (
    SELECT *,
        coalesce(lag(patch.supplier_name IGNORE NULLS) OVER earlier, stored.supplier_name) AS old_name,
        coalesce(lag(patch.contact_email IGNORE NULLS) OVER earlier, stored.contact_email) AS old_email,
        coalesce(lag(patch.country IGNORE NULLS) OVER earlier, stored.country) AS old_country,
        refusal IS NULL AND (
            coalesce(patch.supplier_name, old_name) IS DISTINCT FROM old_name
            OR coalesce(patch.contact_email, old_email) IS DISTINCT FROM old_email
            OR coalesce(patch.country, old_country) IS DISTINCT FROM old_country
        ) AS changes
    FROM updates
    WINDOW earlier AS (PARTITION BY supplier_id, refusal ORDER BY request_id)
), deletions AS (
    SELECT request_id, request_type, order_id,
        CASE
            WHEN status_id IS NULL THEN 'not_found'
            WHEN code_name IS DISTINCT FROM 'Delivered' THEN 'not_delivered'
            WHEN request_id = min(request_id) OVER (PARTITION BY order_id) THEN 'deleted'
            ELSE 'not_found'
        END AS outcome
    FROM calls
    LEFT JOIN customer_orders USING (order_id)
    LEFT JOIN lookup_codes ON code_id = status_id
    WHERE request_type = 'delete_order'
)
SELECT request_id, request_type, supplier_id AS target_id,
    coalesce(refusal, if(changes, 'updated', 'unchanged')) AS outcome, changes::BIGINT AS rows_affected
FROM compared
UNION ALL
SELECT *,
    if(outcome = 'deleted', 1 + (SELECT count(*) FROM order_items i WHERE i.order_id = d.order_id), 0)
FROM deletions d
