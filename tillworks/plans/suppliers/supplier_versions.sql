WITH patches AS (
    SELECT DISTINCT request_id, supplier_id,
        patch.supplier_name, patch.contact_email, patch.country,
        coalesce(trim(patch.supplier_name, ' ') <> '', true) AS accepted
    FROM service_requests
    WHERE request_type = 'update_supplier' AND supplier_id IN (SELECT supplier_id FROM suppliers)
), steps AS (
    SELECT NULL AS request_id, * FROM suppliers
    UNION ALL
    SELECT * EXCLUDE (accepted) FROM patches WHERE accepted
), states AS (
    SELECT supplier_id, request_id,
        last_value(supplier_name IGNORE NULLS) OVER so_far AS supplier_name,
        last_value(contact_email IGNORE NULLS) OVER so_far AS contact_email,
        last_value(country IGNORE NULLS) OVER so_far AS country
    FROM steps
    WINDOW so_far AS (PARTITION BY supplier_id ORDER BY request_id NULLS FIRST)
), versions AS (
    SELECT *
    FROM states
    QUALIFY [supplier_name, contact_email, country] IS DISTINCT FROM
        lag([supplier_name, contact_email, country])
            OVER (PARTITION BY supplier_id ORDER BY request_id NULLS FIRST)
)
SELECT supplier_id, (row_number() OVER history - 1)::INT AS version_no,
    supplier_name, contact_email, country,
    request_id AS from_request_id, lead(request_id) OVER history AS to_request_id
FROM versions
WINDOW history AS (PARTITION BY supplier_id ORDER BY request_id NULLS FIRST)
