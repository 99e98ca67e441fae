WITH attempts AS (
    SELECT *, trim(order_time, ' ') AS written,
        try_strptime(written, '%Y-%m-%d %H:%M:%S') AS iso,
        try_strptime(written, '%d/%m/%Y %H:%M') AS day_first
    FROM legacy_order_lines
    WHERE order_id IS NOT NULL
), typed AS (
    SELECT DISTINCT order_id, line_no, customer_id, product_id, status_name, method_name,
        CASE
            WHEN year(iso) > 0 AND strftime(iso, '%Y-%m-%d %H:%M:%S') = written THEN iso
            WHEN year(day_first) > 0 AND strftime(day_first, '%d/%m/%Y %H:%M') = written
                THEN day_first
        END AS order_ts,
        CASE WHEN regexp_full_match(quantity_text, ' *-?[0-9]{1,9} *')
            THEN quantity_text::INT END AS quantity,
        CASE WHEN regexp_full_match(
            price_text, ' *-?([0-9]{1,9}|[0-9]{1,3}(,[0-9]{3}){1,2})(\.[0-9]{1,2})? *'
        ) THEN replace(price_text, ',', '')::DECIMAL(24, 2) END AS unit_price
    FROM attempts
), judged AS (
    SELECT order_id, count(*) AS lines, sum(quantity * unit_price) AS value,
        CASE
            WHEN order_id IN (
                SELECT order_id FROM customer_orders UNION SELECT order_id FROM order_items
            ) THEN 'already_stored'
            WHEN least(count(line_no), count(order_ts), count(quantity), count(unit_price)) < count(*)
                THEN 'unreadable'
            WHEN count(*) FILTER (
                customer_id IN (SELECT customer_id FROM customers)
                AND product_id IN (SELECT product_id FROM products)
                AND status_name IN (SELECT code_name FROM lookup_codes)
                AND method_name IN (SELECT code_name FROM lookup_codes)
            ) < count(*) THEN 'no_parent'
            WHEN count(DISTINCT (order_ts, customer_id, status_name, method_name)) > 1
                OR count(DISTINCT line_no) < count(*) THEN 'conflict'
            ELSE 'imported'
        END AS outcome
    FROM typed
    GROUP BY order_id
)
SELECT order_id, outcome, if(outcome = 'imported', lines, 0) AS lines_added,
    if(outcome = 'imported', value, 0)::DECIMAL(38, 2) AS value_added
FROM judged
