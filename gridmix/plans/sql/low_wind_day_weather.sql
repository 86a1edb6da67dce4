-- uses: peak_shares, observations
SELECT settlement_date, peak_share, count(point_id) AS observation_count,
    count(DISTINCT point_id) AS point_count, avg(wind_speed) AS mean_wind_speed,
    max(wind_speed) AS max_wind_speed, min(air_temperature) AS min_air_temperature,
    avg(pressure) AS mean_pressure
FROM peak_shares
LEFT JOIN observations
    ON timezone('Europe/London', timezone('UTC', hour_time))::DATE = settlement_date
WHERE peak_share < 0.1
GROUP BY ALL
