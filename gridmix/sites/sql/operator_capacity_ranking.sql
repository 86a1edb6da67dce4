-- uses: running_sites
SELECT country,
    (row_number()
        OVER (PARTITION BY country ORDER BY round(capacity_mw, 3) DESC, operator_key))::INT
        AS operator_rank,
    operator_key, site_count, capacity_mw, country_share
FROM (
    SELECT country, lower(trim(operator, ' ' || chr(160))) AS operator_key, count(*) AS site_count,
        sum(installed_capacity_mw) AS capacity_mw,
        capacity_mw / nullif(sum(capacity_mw) OVER (PARTITION BY country), 0) AS country_share
    FROM running_sites
    GROUP BY country, operator_key
)
WHERE operator_key <> ''
QUALIFY operator_rank <= 10
