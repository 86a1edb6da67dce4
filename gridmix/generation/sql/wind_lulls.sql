-- uses: time_balances
WITH steps AS (
    SELECT start_time, wind_mw / domestic_mw AS wind_share,
        lag(wind_mw / domestic_mw) OVER in_order < 0.1
            AND start_time - lag(start_time) OVER in_order <= INTERVAL 3 HOUR AS continues
    FROM time_balances
    WHERE wind_mw IS NOT NULL AND domestic_mw > 0
    WINDOW in_order AS (ORDER BY start_time)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (ORDER BY start_time) AS lull
    FROM steps
    WHERE wind_share < 0.1
)
SELECT min(start_time) AS first_time, max(start_time) AS last_time,
    date_diff('second', first_time, last_time) AS duration_seconds, count(*) AS time_count,
    min(wind_share) AS min_share
FROM numbered
GROUP BY lull
