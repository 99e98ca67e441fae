WITH RECURSIVE contacts AS (
    SELECT record_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM legacy_customers
    UNION
    SELECT record_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM legacy_customers
), usable AS (
    SELECT * FROM contacts
    WHERE contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 15
), links AS (
    SELECT a.record_id AS one, b.record_id AS other
    FROM usable a
    JOIN usable b USING (kind, contact)
), reach (record_id, reached) AS (
    SELECT record_id, record_id FROM legacy_customers
    UNION
    SELECT record_id, other FROM reach JOIN links ON one = reached
)
SELECT record_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY record_id
