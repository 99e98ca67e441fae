WITH changes AS (
    SELECT DISTINCT c.*, coalesce(s.code_name, '') AS new_status
    FROM status_changes c
    LEFT JOIN lookup_codes s ON s.code_id = c.new_status_id
), windowed AS (
    SELECT *,
        time_bucket(INTERVAL 6 HOUR, change_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM changes
)
SELECT window_start, count(*) AS change_count,
    count(*) FILTER (new_status = 'Cancelled') AS cancelled_count,
    count(*) FILTER (received_ts > change_ts + INTERVAL 1 HOUR) AS late_count,
    cancelled_count / change_count AS cancelled_share
FROM windowed
GROUP BY window_start
