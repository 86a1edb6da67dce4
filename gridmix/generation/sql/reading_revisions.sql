-- uses: named_readings
WITH versions AS (
    SELECT started, fuel_type, published, max(generation) AS mw,
        lag(mw) OVER (PARTITION BY started, fuel_type ORDER BY published) AS previous_mw
    FROM named_readings
    WHERE started IS NOT NULL AND published IS NOT NULL AND generation IS NOT NULL
    GROUP BY started, fuel_type, published
)
SELECT started AS start_time, fuel_type, count(*) AS version_count,
    count(*) FILTER (mw <> previous_mw) AS change_count,
    arg_min(mw, published) AS first_generation, arg_max(mw, published) AS last_generation,
    date_diff('second', min(published), max(published)) AS delay_seconds
FROM versions
GROUP BY started, fuel_type
HAVING change_count > 0
