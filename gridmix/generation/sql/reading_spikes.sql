-- uses: current_readings
SELECT fuel_name, start_time, generation,
    lag(generation) OVER series AS generation_before,
    lead(generation) OVER series AS generation_after,
    generation - list_sort([generation_before, generation, generation_after])[2] AS excess_mw
FROM current_readings
WINDOW series AS (PARTITION BY fuel_name ORDER BY start_time)
QUALIFY abs(excess_mw) > 3000
    AND lag(start_time) OVER series >= start_time - INTERVAL 1 HOUR
    AND lead(start_time) OVER series <= start_time + INTERVAL 1 HOUR
