-- uses: weather_items, weather_response_validation
SELECT response_id, hour_index, point_id, latitude, longitude,
    timezone('UTC', fetched_at) AS fetched_at, hour_time,
    floor((epoch_us(hour_time) - epoch_us(fetched_at)) / 3600e6)::BIGINT AS lead_hours,
    try_cast(item ->> '$.airTemperature.sg' AS DOUBLE) AS air_temperature,
    try_cast(item ->> '$.pressure.sg' AS DOUBLE) AS pressure,
    try_cast(item ->> '$.windSpeed.sg' AS DOUBLE) AS wind_speed,
    try_cast(item ->> '$.windDirection.sg' AS DOUBLE) AS wind_direction,
    try_cast(item ->> '$.currentSpeed.sg' AS DOUBLE) AS current_speed,
    try_cast(item ->> '$.currentDirection.sg' AS DOUBLE) AS current_direction,
    try_cast(item ->> '$.waveDirection.sg' AS DOUBLE) AS wave_direction,
    try_cast(item ->> '$.waveHeight.sg' AS DOUBLE) AS wave_height,
    try_cast(item ->> '$.wavePeriod.sg' AS DOUBLE) AS wave_period
FROM weather_items JOIN weather_response_validation USING (feed, response_id)
WHERE feed = 'forecast' AND verdict = 'ok'
