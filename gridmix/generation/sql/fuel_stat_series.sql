-- uses: daily_fuel_stats
SELECT fuel_name,
    unnest(['max_generation', 'median_generation', 'min_generation']) AS statistic,
    settlement_date,
    (row_number() OVER (PARTITION BY fuel_name ORDER BY settlement_date))::INT AS series_position,
    unnest([max_generation, median_generation, min_generation]) AS value_mw
FROM daily_fuel_stats
WHERE fuel_name IN ('Wind', 'CCGT', 'Nuclear')
