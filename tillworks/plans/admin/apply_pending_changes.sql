WITH orders AS (
    SELECT o.*, coalesce(s.code_name, '') AS status
    FROM customer_orders o
    LEFT JOIN lookup_codes s ON s.code_id = o.status_id
), changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, '') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
), winners AS (
    SELECT *, new_status IN ('Delivered', 'Cancelled') AS closes
    FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY closes DESC, if(closes, change_ts, NULL), if(closes, change_id, NULL),
            change_ts DESC, change_id DESC
    ) = 1
), updated AS (
    SELECT o.order_id, customer_id, new_status, coalesce(new_status, status) AS status
    FROM orders o
    LEFT JOIN winners w ON w.order_id = o.order_id AND o.status NOT IN ('Delivered', 'Cancelled')
), deleted AS (
    SELECT order_id FROM updated WHERE status = 'Delivered'
    INTERSECT
    SELECT order_id FROM service_requests WHERE request_type = 'delete_order'
), delivered AS (
    SELECT customer_id, product_id
    FROM updated JOIN order_items USING (order_id)
    WHERE status = 'Delivered'
), closures AS (
    SELECT customer_id FROM service_requests WHERE request_type = 'deactivate_customer'
), stock AS (
    SELECT stock_qty AS units FROM inventory
    UNION ALL
    SELECT quantity FROM updated JOIN order_items USING (order_id) WHERE new_status = 'Cancelled'
), patches AS (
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
        coalesce(arg_max(p.country, request_id) FILTER (accepted), s.country) AS country
    FROM suppliers s
    LEFT JOIN patches p USING (supplier_id)
    GROUP BY s.supplier_id, s.supplier_name, s.contact_email, s.country
)
SELECT
    (SELECT count(*) FROM updated WHERE new_status = 'Delivered') AS newly_delivered,
    (SELECT count(*) FROM updated WHERE new_status = 'Cancelled') AS newly_cancelled,
    (
        SELECT count(DISTINCT review_id)
        FROM review_submissions SEMI JOIN delivered USING (customer_id, product_id)
        WHERE rating BETWEEN 1 AND 5
    ) AS reviews_admitted,
    (SELECT count(*) FROM updated ANTI JOIN deleted USING (order_id)) AS orders_left,
    (SELECT count(*) FROM order_items ANTI JOIN deleted USING (order_id)) AS lines_left,
    (SELECT coalesce(sum(units), 0)::BIGINT FROM stock) AS stock_total,
    (SELECT count(*) FROM customers ANTI JOIN closures USING (customer_id) WHERE is_active)
        AS active_customers,
    (SELECT count(*) FROM (FROM patched EXCEPT FROM suppliers)) AS suppliers_changed
