-- uses: wind_hours
SELECT month(hour_start)::INT AS month_of_year, hour(hour_start)::INT AS hour_of_day,
    count(*) AS hour_count, min(wind_mw) AS min_wind_mw, avg(wind_mw) AS mean_wind_mw,
    avg(supply_mw) AS mean_supply_mw, sum(wind_mw) / nullif(sum(supply_mw), 0) AS wind_share
FROM wind_hours
GROUP BY month_of_year, hour_of_day
