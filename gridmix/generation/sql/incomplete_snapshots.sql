WITH snapshots AS (
    SELECT publish_time, start_time, settlement_date, settlement_period,
        histogram(fuel_type) FILTER (generation IS NOT NULL) AS counts
    FROM fuel_readings
    GROUP BY ALL
)
SELECT publish_time, start_time, settlement_date, settlement_period,
    coalesce(string_agg(fuel_type, ',' ORDER BY fuel_type) FILTER (counts[fuel_type] IS NULL), '')
        AS missing_fuels,
    coalesce(string_agg(fuel_type, ',' ORDER BY fuel_type) FILTER (counts[fuel_type] > 1), '')
        AS repeated_fuels
FROM snapshots, fuel_types
GROUP BY ALL
HAVING missing_fuels <> '' OR repeated_fuels <> ''
