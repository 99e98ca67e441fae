WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR
    FROM (SELECT DISTINCT * FROM legacy_order_lines)
), cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE (row_id))))
), joint AS (
    SELECT a.name AS determinant, b.name AS dependent, a.content, count(*) AS size
    FROM cells a
    JOIN cells b USING (row_id)
    WHERE a.content IS NOT NULL
    GROUP BY a.name, b.name, a.content, b.content
), per_value AS (
    SELECT determinant, dependent, count(*) AS variants, sum(size) - max(size) AS excess
    FROM joint
    GROUP BY determinant, dependent, content
), names AS (
    SELECT column_name FROM (DESCRIBE legacy_order_lines)
)
SELECT a.column_name AS determinant, b.column_name AS dependent,
    count(variants) AS determinant_values,
    count(*) FILTER (variants > 1) AS violating_values,
    coalesce(sum(excess), 0)::BIGINT AS rows_to_remove
FROM names a
JOIN names b ON a.column_name <> b.column_name
LEFT JOIN per_value v ON v.determinant = a.column_name AND v.dependent = b.column_name
GROUP BY 1, 2
