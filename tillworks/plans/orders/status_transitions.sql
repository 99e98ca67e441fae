WITH changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, 'Unknown') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
), kept AS (
    SELECT *, new_status_id IS DISTINCT FROM lag(new_status_id) OVER sequence AS starts
    FROM changes
    WINDOW sequence AS (PARTITION BY order_id ORDER BY change_ts, change_id)
    QUALIFY count(*) FILTER (new_status IN ('Delivered', 'Cancelled'))
        OVER (sequence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), steps AS (
    SELECT new_status AS from_status, lead(new_status) OVER sequence AS to_status,
        (epoch_us(lead(change_ts) OVER sequence) - epoch_us(change_ts)) / 3.6e9 AS hours
    FROM kept
    WHERE starts
    WINDOW sequence AS (PARTITION BY order_id ORDER BY change_ts, change_id)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(hours) AS mean_hours
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
