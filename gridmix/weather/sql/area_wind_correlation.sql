-- uses: weather_history
WITH newest AS (
    FROM weather_history QUALIFY row_number() OVER (
        PARTITION BY point_id, hour_time ORDER BY fetched_at DESC, response_id DESC, hour_index DESC
    ) = 1
), areas AS (
    SELECT hour_time, floor(latitude)::INT AS lat, floor(longitude)::INT AS lon,
        avg(wind_speed) AS speed, round(speed, 6) < 3.5 AS calm
    FROM newest WHERE wind_speed IS NOT NULL GROUP BY hour_time, lat, lon
)
SELECT a.lat AS latitude_a, a.lon AS longitude_a, b.lat AS latitude_b, b.lon AS longitude_b,
    6371 * acos(sin(radians(a.lat + 0.5)) * sin(radians(b.lat + 0.5))
        + cos(radians(a.lat + 0.5)) * cos(radians(b.lat + 0.5)) * cos(radians(b.lon - a.lon)))
        AS distance_km,
    count(*) AS hour_count, count(*) FILTER (a.calm OR b.calm) AS either_calm_hours,
    count(*) FILTER (a.calm AND b.calm) AS both_calm_hours,
    CASE WHEN least(max(a.speed) - min(a.speed), max(b.speed) - min(b.speed)) >= 0.000001
         THEN corr(a.speed, b.speed) END AS correlation
FROM areas AS a JOIN areas AS b ON a.hour_time = b.hour_time AND [a.lat, a.lon] < [b.lat, b.lon]
GROUP BY a.lat, a.lon, b.lat, b.lon
