-- uses: wind_vs_weather
SELECT floor(round(mean_wind_speed, 6))::INT AS speed_bin, count(*) AS hour_count,
    quantile_cont(wind_mw, 0.1) AS p10_wind_mw, quantile_cont(wind_mw, 0.5) AS median_wind_mw,
    quantile_cont(wind_mw, 0.9) AS p90_wind_mw
FROM wind_vs_weather
GROUP BY speed_bin
