SELECT request_id, point_id, latitude, longitude,
    'airTemperature,pressure,windSpeed,windDirection,currentSpeed,currentDirection,waveDirection,'
        || 'waveHeight,wavePeriod' AS params,
    epoch(TIMESTAMP '2025-02-03')::BIGINT + 3600 * hours_in_future::BIGINT AS start_epoch,
    start_epoch AS end_epoch, 'sg' AS source
FROM download_requests JOIN weather_points USING (point_id)
WHERE request_kind = 'horizon' AND hours_in_future IS NOT NULL
