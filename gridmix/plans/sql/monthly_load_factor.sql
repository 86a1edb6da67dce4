-- uses: wind_hours, capacity_curve
SELECT date_trunc('month', hour_start)::DATE AS month_start, count(*) AS hour_count,
    sum(wind_mw) AS wind_mwh, sum(cumulative_installed_capacity_mw) AS possible_mwh,
    wind_mwh / possible_mwh AS load_factor
FROM wind_hours JOIN capacity_curve ON calendar_date = hour_start::DATE
WHERE cumulative_installed_capacity_mw > 0
GROUP BY month_start
