-- uses: observations
SELECT point_id, floor(((wind_direction + 15) % 360 + 360) % 360 / 30)::INT AS sector,
    CASE WHEN wind_speed < 4 THEN 0 WHEN wind_speed < 8 THEN 1
        WHEN wind_speed < 12 THEN 2 ELSE 3 END
        AS speed_band,
    count(*) AS hour_count, hour_count / sum(hour_count) OVER (PARTITION BY point_id) AS frequency
FROM observations
WHERE wind_speed IS NOT NULL AND wind_direction IS NOT NULL
GROUP BY point_id, sector, speed_band
