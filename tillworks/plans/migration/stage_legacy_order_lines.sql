WITH attempts AS (
    SELECT DISTINCT *, trim(order_time, ' ') AS written,
        try_strptime(written, '%Y-%m-%d %H:%M:%S') AS iso,
        try_strptime(written, '%d/%m/%Y %H:%M') AS day_first
    FROM legacy_order_lines
), typed AS (
    SELECT order_id, line_no, customer_id, product_id,
        CASE
            WHEN year(iso) > 0 AND strftime(iso, '%Y-%m-%d %H:%M:%S') = written THEN iso
            WHEN year(day_first) > 0 AND strftime(day_first, '%d/%m/%Y %H:%M') = written
                THEN day_first
        END AS order_ts,
        CASE WHEN regexp_full_match(quantity_text, ' *-?[0-9]{1,9} *')
            THEN quantity_text::INT END AS quantity,
        CASE WHEN regexp_full_match(
            price_text, ' *-?([0-9]{1,9}|[0-9]{1,3}(,[0-9]{3}){1,2})(\.[0-9]{1,2})? *'
        ) THEN replace(price_text, ',', '')::DECIMAL(12, 2) END AS unit_price
    FROM attempts
)
SELECT *,
    CASE
        WHEN order_id IS NULL OR line_no IS NULL OR customer_id IS NULL OR product_id IS NULL
            THEN 'missing_key'
        WHEN order_ts IS NULL THEN 'bad_time'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN unit_price IS NULL THEN 'bad_price'
        ELSE 'staged'
    END AS outcome
FROM typed
