-- uses: wind_hours, observations
SELECT hour_start, wind_mw, supply_mw, count(*) AS point_count, avg(wind_speed) AS mean_wind_speed,
    avg(air_temperature) AS mean_air_temperature, avg(pressure) AS mean_pressure
FROM wind_hours JOIN observations ON hour_time = hour_start
WHERE wind_speed IS NOT NULL
GROUP BY ALL
