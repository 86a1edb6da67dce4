-- uses: wind_vs_weather, fleet_power_curve
SELECT hour_start, mean_wind_speed, speed_bin, hour_count AS bin_hour_count, wind_mw,
    median_wind_mw AS expected_wind_mw, median_wind_mw - wind_mw AS shortfall_mw,
    wind_mw / median_wind_mw AS output_ratio
FROM wind_vs_weather JOIN fleet_power_curve ON speed_bin = floor(round(mean_wind_speed, 6))
WHERE median_wind_mw > 0 AND wind_mw < 0.7 * median_wind_mw - 0.000001
