-- uses: weather_forecast, wind_vs_weather
WITH issued AS (
    FROM weather_forecast WHERE fetched_at < hour_time::DATE QUALIFY row_number() OVER (
        PARTITION BY point_id, hour_time ORDER BY fetched_at DESC, response_id DESC, hour_index DESC
    ) = 1
), speeds AS (
    SELECT hour_time, count(*) AS point_count, avg(wind_speed) AS forecast_wind_speed
    FROM issued WHERE wind_speed IS NOT NULL GROUP BY hour_time
), expected AS (
    SELECT speeds.*, count(wind_mw) AS history_hours, quantile_cont(wind_mw, 0.1) AS low_wind_mw,
        quantile_cont(wind_mw, 0.5) AS expected_wind_mw, quantile_cont(wind_mw, 0.9) AS high_wind_mw
    FROM speeds LEFT JOIN wind_vs_weather ON hour_start::DATE < hour_time::DATE
        AND floor(round(mean_wind_speed, 6)) = floor(round(forecast_wind_speed, 6))
    GROUP BY ALL
)
SELECT expected.*, wind_mw, expected_wind_mw - wind_mw AS error_mw
FROM expected LEFT JOIN wind_hours ON hour_start = hour_time
