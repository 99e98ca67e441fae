WITH changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, '') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
), kept AS (
    SELECT *, new_status_id IS DISTINCT FROM lag(new_status_id) OVER sequence AS starts
    FROM changes
    WINDOW sequence AS (PARTITION BY order_id ORDER BY change_ts, change_id)
    QUALIFY count(*) FILTER (new_status IN ('Delivered', 'Cancelled'))
        OVER (sequence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), numbered AS (
    SELECT *,
        sum(starts::INT) OVER (PARTITION BY order_id ORDER BY change_ts, change_id)::INT
            AS interval_no
    FROM kept
)
SELECT order_id, interval_no, new_status_id AS status_id, min(change_ts) AS valid_from,
    lead(min(change_ts)) OVER (PARTITION BY order_id ORDER BY interval_no) AS valid_to,
    count(*) AS change_count
FROM numbered
GROUP BY order_id, interval_no, new_status_id
