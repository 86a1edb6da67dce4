-- Wind and all supply in each hour that has a wind level.
-- uses: hourly_levels
SELECT hour_start, max(level) FILTER (fuel_name = 'Wind') AS wind_mw, sum(level) AS supply_mw
FROM hourly_levels
GROUP BY hour_start
HAVING wind_mw IS NOT NULL
