-- uses: register_upsert
SELECT region, count(*) AS site_count, coalesce(sum(installed_capacity_mw), 0) AS capacity_mw
FROM register_upsert
WHERE development_status = 'Operational' AND starts_with(technology_type, 'Wind')
    AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND date_operational IS NOT NULL
GROUP BY region
