WITH patches AS (
    SELECT DISTINCT request_id, supplier_id,
        patch.supplier_name, patch.contact_email, patch.country,
        coalesce(trim(patch.supplier_name, ' ') <> '', true) AS accepted
    FROM service_requests
    WHERE request_type = 'update_supplier' AND supplier_id IN (SELECT supplier_id FROM suppliers)
), patched AS (
    SELECT s.supplier_id,
        coalesce(arg_max(p.supplier_name, request_id) FILTER (accepted), s.supplier_name)
            AS supplier_name,
        coalesce(arg_max(p.contact_email, request_id) FILTER (accepted), s.contact_email)
            AS contact_email,
        coalesce(arg_max(p.country, request_id) FILTER (accepted), s.country) AS country,
        count(*) FILTER (accepted) AS accepted_count,
        count(*) FILTER (NOT accepted) AS rejected_count
    FROM suppliers s
    LEFT JOIN patches p USING (supplier_id)
    GROUP BY s.supplier_id, s.supplier_name, s.contact_email, s.country
)
SELECT * FROM patched
