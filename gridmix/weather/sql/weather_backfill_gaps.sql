-- uses: request_bounds, weather_history
WITH missing AS (
    SELECT point_id,
        epoch_ms(1000 * unnest(generate_series(start_epoch, end_epoch, 3600))) AS hour_time
    FROM request_bounds
    WHERE request_kind = 'history' AND point_id IS NOT NULL
    EXCEPT
    SELECT point_id, hour_time FROM weather_history
)
SELECT point_id, min(hour_time) AS first_hour, max(hour_time) AS last_hour,
    count(*) AS missing_hours
FROM (
    SELECT *, epoch(hour_time) - 3600 * row_number()
        OVER (PARTITION BY point_id ORDER BY hour_time) AS run
    FROM missing
)
GROUP BY point_id, run
