-- uses: daily_fuel_stats, named_readings
SELECT *, settlement_date IN (
    SELECT day FROM named_readings
    WHERE domestic AND day IS NOT NULL AND (published < TIMESTAMP '2025-01-01') IS NOT TRUE
) AS refreshed
FROM daily_fuel_stats
