-- Each fuel's mean output per hour.
-- uses: current_readings
SELECT date_trunc('hour', start_time) AS hour_start, fuel_group, fuel_name, domestic,
    sum(generation)::DOUBLE / count(*) AS level
FROM current_readings
GROUP BY ALL
