-- uses: running_sites
WITH months AS (
    SELECT region, technology_type, last_day(unnest(generate_series(
        date_trunc('month', min(date_operational)), DATE '2025-01-01', INTERVAL 1 MONTH
    ))) AS month_end
    FROM running_sites
    GROUP BY region, technology_type
)
SELECT m.region, m.technology_type, month_end,
    coalesce(sum(installed_capacity_mw) FILTER (last_day(date_operational) = month_end), 0)
        AS added_mw,
    count(*) AS site_count, sum(installed_capacity_mw) AS cumulative_installed_capacity_mw
FROM months AS m
JOIN running_sites AS s ON s.region IS NOT DISTINCT FROM m.region
    AND s.technology_type = m.technology_type AND date_operational <= month_end
GROUP BY m.region, m.technology_type, month_end
