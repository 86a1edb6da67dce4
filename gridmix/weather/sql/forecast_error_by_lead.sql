-- uses: weather_forecast, observations
SELECT lead_hours // 6 * 6 AS lead_from_hours, count(*) AS pair_count,
    avg(f.wind_speed - o.wind_speed) AS speed_bias,
    avg(abs(f.wind_speed - o.wind_speed)) AS speed_mae,
    sqrt(avg((f.wind_speed - o.wind_speed) ** 2)) AS speed_rmse,
    avg(180 - abs(abs(f.wind_direction - o.wind_direction) % 360 - 180)) AS direction_mae
FROM weather_forecast AS f JOIN observations AS o USING (point_id, hour_time)
WHERE lead_hours >= 0 AND f.wind_speed IS NOT NULL AND o.wind_speed IS NOT NULL
GROUP BY lead_from_hours
