-- uses: hourly_levels, wind_hours
SELECT date_trunc('month', hour_start)::DATE AS month_start, fuel_name, count(*) AS hour_count,
    CASE WHEN count(DISTINCT wind_mw) = 1 THEN NULL
         WHEN count(DISTINCT level) = 1 THEN 0
         ELSE regr_slope(level, wind_mw) END AS mw_per_wind_mw,
    CASE WHEN count(DISTINCT wind_mw) > 1 AND count(DISTINCT level) > 1
         THEN corr(level, wind_mw) END AS correlation
FROM hourly_levels JOIN wind_hours USING (hour_start)
WHERE fuel_name <> 'Wind'
GROUP BY month_start, fuel_name
