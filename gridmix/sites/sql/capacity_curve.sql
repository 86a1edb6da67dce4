-- uses: running_sites
SELECT calendar_date,
    sum(coalesce(sum(installed_capacity_mw), 0)) OVER (ORDER BY calendar_date)
        AS cumulative_installed_capacity_mw
FROM (
    SELECT unnest(generate_series(min(date_operational), DATE '2025-01-31', INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM running_sites
)
LEFT JOIN running_sites ON date_operational = calendar_date
GROUP BY calendar_date
