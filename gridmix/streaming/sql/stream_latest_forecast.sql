-- uses: weather_forecast
SELECT point_id, hour_time, response_id, fetched_at, air_temperature, pressure, wind_speed,
    wind_direction, current_speed, current_direction, wave_direction, wave_height, wave_period
FROM weather_forecast
QUALIFY row_number() OVER (
    PARTITION BY point_id, hour_time ORDER BY fetched_at DESC, response_id DESC, hour_index DESC
) = 1
