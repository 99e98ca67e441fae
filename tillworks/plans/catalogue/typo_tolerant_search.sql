WITH searches AS (
    SELECT DISTINCT request_id, customer_id, requested_ts,
        nullif(lower(trim(search_term, ' ')), '') AS term
    FROM service_requests
    WHERE request_type = 'search'
), vocabulary AS (
    SELECT known, count(DISTINCT product_id) AS product_count
    FROM (SELECT product_id, unnest(string_split(lower(product_name), ' ')) AS known FROM products)
    WHERE known <> ''
    GROUP BY known
), unknown_words AS (
    SELECT word, count(DISTINCT request_id) AS search_count
    FROM (SELECT request_id, unnest(string_split(term, ' ')) AS word FROM searches)
    WHERE length(word) >= 4 AND word NOT IN (SELECT known FROM vocabulary)
    GROUP BY word
), shortened_words AS (
    SELECT word, i, word[:i - 1] || word[i + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS i FROM unknown_words)
), shortened_known AS (
    SELECT known, i, known[:i - 1] || known[i + 1:] AS rest
    FROM (SELECT known, unnest(generate_series(1, length(known))) AS i FROM vocabulary)
), neighbours AS (
    SELECT word, known FROM shortened_words JOIN shortened_known USING (i, rest)
    UNION SELECT word, rest FROM shortened_words
    UNION SELECT rest, known FROM shortened_known
), suggestions AS (
    SELECT word, known AS suggestion, product_count
    FROM neighbours
    JOIN vocabulary USING (known)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY product_count DESC, known) = 1
)
SELECT * FROM unknown_words LEFT JOIN suggestions USING (word)
