-- uses: current_readings
WITH wind AS (SELECT start_time, generation FROM current_readings WHERE fuel_name = 'Wind')
SELECT later.start_time, later.generation, max(earlier.start_time) AS earlier_time,
    later.generation - arg_max(earlier.generation, earlier.start_time) AS ramp_mw
FROM wind AS later
LEFT JOIN wind AS earlier ON earlier.start_time
    BETWEEN later.start_time - INTERVAL 90 MINUTE AND later.start_time - INTERVAL 60 MINUTE
GROUP BY later.start_time, later.generation
