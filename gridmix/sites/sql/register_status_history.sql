WITH versions AS (
    SELECT ref_id, DATE '2025-01-31' AS valid_from, development_status, installed_capacity_mw
    FROM site_register
    UNION
    SELECT ref_id, extract_date, development_status, installed_capacity_mw
    FROM register_changes
    WHERE extract_date > DATE '2025-01-31'
), openings AS (
    SELECT * FROM versions
    WINDOW in_order AS (PARTITION BY ref_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1
        OR development_status IS DISTINCT FROM lag(development_status) OVER in_order
        OR installed_capacity_mw IS DISTINCT FROM lag(installed_capacity_mw) OVER in_order
)
SELECT ref_id, valid_from,
    lead(valid_from) OVER (PARTITION BY ref_id ORDER BY valid_from) AS valid_to,
    development_status, installed_capacity_mw
FROM openings
