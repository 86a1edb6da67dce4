-- uses: weather_items, weather_response_validation
SELECT response_id, hour_index, point_id, latitude, longitude,
    timezone('UTC', fetched_at) AS fetched_at, hour_time,
    try_cast(item ->> '$.airTemperature.sg' AS DOUBLE) AS air_temperature,
    try_cast(item ->> '$.pressure.sg' AS DOUBLE) AS pressure,
    try_cast(item ->> '$.windSpeed.sg' AS DOUBLE) AS wind_speed,
    try_cast(item ->> '$.windDirection.sg' AS DOUBLE) AS wind_direction,
    TIMESTAMP '2025-02-03' AS ingested_at
FROM weather_items JOIN weather_response_validation USING (feed, response_id)
WHERE feed = 'history' AND verdict = 'ok'
