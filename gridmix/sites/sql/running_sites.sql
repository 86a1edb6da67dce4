-- The operational, located and dated wind sites, with unknown capacity as 0.
SELECT * EXCLUDE (case_notes) REPLACE (coalesce(installed_capacity_mw, 0) AS installed_capacity_mw)
FROM site_register
WHERE development_status = 'Operational' AND starts_with(technology_type, 'Wind')
    AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND date_operational IS NOT NULL
