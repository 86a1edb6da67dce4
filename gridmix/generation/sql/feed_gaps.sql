-- uses: named_readings
SELECT fuel_type, lag(started) OVER (PARTITION BY fuel_type ORDER BY started) AS last_before,
    started AS first_after, date_diff('second', last_before, started) AS gap_seconds
FROM named_readings
WHERE started IS NOT NULL AND generation IS NOT NULL
QUALIFY gap_seconds > 3600
