-- uses: named_readings
SELECT time_bucket(INTERVAL 30 MINUTE, started) - to_minutes(earlier) AS window_start,
    window_start + INTERVAL 60 MINUTE AS window_end, fuel_name, count(*) AS reading_count,
    min(generation) AS min_generation, avg(generation) AS mean_generation,
    max(generation) AS max_generation
FROM named_readings, unnest([0, 30]) AS shifts(earlier)
WHERE started IS NOT NULL AND generation IS NOT NULL
GROUP BY window_start, fuel_name
