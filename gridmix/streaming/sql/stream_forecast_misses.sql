-- uses: weather_forecast, weather_history
SELECT f.response_id AS forecast_id, o.response_id AS observation_id, hour_time, point_id,
    lead_hours,
    f.wind_speed AS forecast_speed, o.wind_speed AS observed_speed,
    round(forecast_speed - observed_speed, 6) AS speed_error
FROM (
    SELECT * FROM weather_forecast
    QUALIFY hour_index = max(hour_index) OVER (PARTITION BY response_id, hour_time)
) AS f
JOIN (
    SELECT * FROM weather_history
    QUALIFY hour_index = max(hour_index) OVER (PARTITION BY response_id, hour_time)
) AS o USING (point_id, hour_time)
WHERE lead_hours BETWEEN 0 AND 48 AND abs(speed_error) >= 2
