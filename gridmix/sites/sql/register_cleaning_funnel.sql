SELECT stage, outcome, count(ref_id) AS record_count,
    coalesce(sum(installed_capacity_mw), 0) AS capacity_mw
FROM (
    VALUES (1, 'not_operational'), (2, 'not_wind'), (3, 'no_coordinates'), (4, 'no_date'),
        (5, 'kept_zero_filled'), (6, 'kept')
) AS stages(stage, outcome)
LEFT JOIN (
    SELECT *,
        CASE WHEN development_status IS DISTINCT FROM 'Operational' THEN 1
             WHEN starts_with(technology_type, 'Wind') IS NOT TRUE THEN 2
             WHEN x_coordinate IS NULL OR y_coordinate IS NULL THEN 3
             WHEN date_operational IS NULL THEN 4
             WHEN installed_capacity_mw IS NULL THEN 5
             ELSE 6 END AS stage
    FROM site_register
) USING (stage)
GROUP BY stage, outcome
