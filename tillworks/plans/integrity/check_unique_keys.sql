WITH counted (table_name, key_1, key_2, row_count, distinct_rows) AS (
    SELECT 'status_changes', change_id, 0, count(*), count(DISTINCT t)
    FROM status_changes t GROUP BY ALL
    UNION ALL
    SELECT 'review_submissions', customer_id, product_id, count(*), count(DISTINCT t)
    FROM review_submissions t GROUP BY ALL
    UNION ALL
    SELECT 'legacy_customers', customer_id, 0, count(*), count(DISTINCT t)
    FROM legacy_customers t GROUP BY ALL
    UNION ALL
    SELECT 'order_items', order_id, product_id, count(*), count(DISTINCT t)
    FROM order_items t GROUP BY ALL
    UNION ALL
    SELECT 'legacy_order_lines', order_id, line_no, count(*), count(DISTINCT t)
    FROM legacy_order_lines t GROUP BY ALL
)
SELECT * FROM counted WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL AND row_count > 1
