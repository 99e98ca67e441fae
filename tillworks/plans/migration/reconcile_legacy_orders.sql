WITH typed AS (
    SELECT order_id, line_no, product_id,
        CASE WHEN regexp_full_match(quantity_text, ' *-?[0-9]{1,9} *')
            THEN quantity_text::INT END AS quantity
    FROM legacy_order_lines
    WHERE order_id IS NOT NULL AND line_no IS NOT NULL
), legacy AS (
    SELECT order_id, line_no, count(*) AS copies, list(DISTINCT [product_id, quantity]) AS contents
    FROM typed
    GROUP BY order_id, line_no
), migrated AS (
    SELECT order_id, line_no, product_id, quantity
    FROM order_items
    JOIN customer_orders USING (order_id)
    WHERE order_ts < TIMESTAMP '2023-05-01 00:00:00'
)
SELECT order_id, line_no, coalesce(copies, 0) AS legacy_rows, quantity AS stored_quantity,
    CASE
        WHEN copies IS NULL THEN 'only_stored'
        WHEN quantity IS NULL THEN 'only_legacy'
        WHEN len(contents) > 1 THEN 'ambiguous'
        WHEN contents[1] IS NOT DISTINCT FROM [product_id, quantity] THEN 'same'
        ELSE 'differs'
    END AS outcome
FROM legacy
FULL JOIN migrated USING (order_id, line_no)
