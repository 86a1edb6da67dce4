-- uses: daily_fuel_stats, capacity_curve
SELECT * EXCLUDE (calendar_date),
    max_generation / nullif(cumulative_installed_capacity_mw, 0)
        AS max_generation_as_percentage_of_installed_capacity
FROM daily_fuel_stats LEFT JOIN capacity_curve ON calendar_date = settlement_date
WHERE fuel_name = 'Wind'
