WITH searches AS (
    SELECT DISTINCT request_id, customer_id, requested_ts,
        nullif(lower(trim(search_term, ' ')), '') AS term
    FROM service_requests
    WHERE request_type = 'search'
), marked AS (
    SELECT *, requested_ts > INTERVAL 30 MINUTE
        + lag(requested_ts) OVER (PARTITION BY customer_id ORDER BY requested_ts) AS starts
    FROM searches
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY requested_ts) AS number
    FROM marked
)
SELECT customer_id, min(requested_ts) AS session_start, max(requested_ts) AS session_end,
    count(*) AS search_count, count(DISTINCT term) AS distinct_terms
FROM numbered
GROUP BY customer_id, number
