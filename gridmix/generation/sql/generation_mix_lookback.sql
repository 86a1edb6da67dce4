-- uses: reading_shares
SELECT publish_time, start_time, day AS settlement_date, settlement_period, fuel_type, generation,
    fuel_group, fuel_name, total_generation, supply_share AS percentage_of_total_generation,
    domestic_generation, domestic_share AS percentage_of_domestic_generation
FROM reading_shares AS r
WHERE published BETWEEN TIMESTAMP '2024-11-03' AND TIMESTAMP '2025-02-01'
    AND (day IS NOT NULL OR r.settlement_date IS NULL)
