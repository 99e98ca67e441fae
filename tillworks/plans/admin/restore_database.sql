WITH measured (table_name, column_name, counts) AS (
    SELECT 'lookup_codes', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM lookup_codes)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM customers)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'suppliers', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM suppliers)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM products)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM inventory)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_orders', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM customer_orders)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM order_items)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'review_submissions', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM review_submissions)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_values
FROM measured
