-- uses: weather_history
WITH calm AS (
    SELECT point_id, hour_time, min(wind_speed) AS lowest,
        hour_time - lag(hour_time) OVER (PARTITION BY point_id ORDER BY hour_time) AS step
    FROM weather_history
    WHERE wind_speed < 3.5
    GROUP BY point_id, hour_time
)
SELECT point_id, min(hour_time) AS first_hour, max(hour_time) AS last_hour, count(*) AS hour_count,
    min(lowest) AS min_wind_speed
FROM (
    SELECT *, count(*) FILTER (step > INTERVAL 1 HOUR)
        OVER (PARTITION BY point_id ORDER BY hour_time) AS spell
    FROM calm
)
GROUP BY point_id, spell
