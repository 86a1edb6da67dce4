-- uses: request_bounds
SELECT request_id, point_id, latitude, longitude,
    'airTemperature,pressure,windSpeed,windDirection' AS params, start_epoch, end_epoch
FROM request_bounds JOIN weather_points USING (point_id)
WHERE request_kind = 'history'
