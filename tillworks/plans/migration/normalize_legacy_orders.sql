WITH entities (entity, entity_id, line_no, source_rows, versions) AS (
    SELECT 'customer', customer_id, 0, count(*),
        count(DISTINCT row(customer_name, customer_email))
    FROM legacy_order_lines GROUP BY ALL
    UNION ALL
    SELECT 'supplier', supplier_id, 0, count(*),
        count(DISTINCT row(supplier_name))
    FROM legacy_order_lines GROUP BY ALL
    UNION ALL
    SELECT 'product', product_id, 0, count(*),
        count(DISTINCT row(product_name, category_name, supplier_id))
    FROM legacy_order_lines GROUP BY ALL
    UNION ALL
    SELECT 'order', order_id, 0, count(*),
        count(DISTINCT row(customer_id, order_time, status_name, method_name))
    FROM legacy_order_lines GROUP BY ALL
    UNION ALL
    SELECT 'line', order_id, line_no, count(*),
        count(DISTINCT row(product_id, quantity_text, price_text))
    FROM legacy_order_lines GROUP BY ALL
)
SELECT *, if(versions = 1, 'written', 'conflict') AS outcome
FROM entities
WHERE entity_id IS NOT NULL AND line_no IS NOT NULL
