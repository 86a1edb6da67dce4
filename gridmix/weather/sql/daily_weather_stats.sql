-- uses: observations
SELECT * EXCLUDE (east, north),
    CASE WHEN sqrt(east * east + north * north) >= 0.000001
         THEN round((degrees(atan2(east, north)) + 360) % 360, 3) % 360 END AS mean_wind_direction
FROM (
    SELECT point_id, hour_time::DATE AS weather_date, count(*) AS hour_count,
        min(wind_speed) AS min_wind_speed, median(wind_speed) AS median_wind_speed,
        max(wind_speed) AS max_wind_speed, avg(air_temperature) AS mean_air_temperature,
        avg(pressure) AS mean_pressure,
        sum(wind_speed * sin(radians(wind_direction))) AS east,
        sum(wind_speed * cos(radians(wind_direction))) AS north
    FROM observations
    GROUP BY ALL
)
