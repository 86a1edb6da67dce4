-- Wind, domestic generation and all supply at each start time.
-- uses: current_readings
SELECT start_time,
    max(generation) FILTER (fuel_name = 'Wind') AS wind_mw,
    (sum(generation) FILTER (domestic))::BIGINT AS domestic_mw,
    sum(generation)::BIGINT AS supply_mw
FROM current_readings
GROUP BY start_time
