-- uses: observations
WITH grid AS (
    SELECT DISTINCT point_id, hour_time::DATE + to_hours(unnest(range(24))) AS hour_time
    FROM observations
)
SELECT grid.point_id, grid.hour_time, arg_max(seen.wind_speed, seen.hour_time) AS wind_speed,
    max(seen.hour_time) AS source_time, coalesce(source_time < grid.hour_time, false) AS carried
FROM grid
LEFT JOIN (SELECT * FROM observations WHERE wind_speed IS NOT NULL) AS seen
    ON seen.point_id = grid.point_id
    AND seen.hour_time BETWEEN grid.hour_time - INTERVAL 6 HOUR AND grid.hour_time
GROUP BY grid.point_id, grid.hour_time
