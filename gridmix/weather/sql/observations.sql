-- The newest report of each point and hour.
-- uses: weather_history
SELECT point_id, hour_time, response_id, fetched_at, air_temperature, pressure, wind_speed,
    wind_direction
FROM weather_history
QUALIFY row_number() OVER (
    PARTITION BY point_id, hour_time ORDER BY fetched_at DESC, response_id DESC, hour_index DESC
) = 1
