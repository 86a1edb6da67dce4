-- uses: reading_shares
SELECT day AS settlement_date, fuel_group, fuel_name,
    max(generation) AS max_generation,
    median(generation::DOUBLE) AS median_generation,
    min(generation) AS min_generation,
    min(domestic_share) AS min_percentage_of_total_generation,
    max(domestic_share) AS max_percentage_of_total_generation,
    median(domestic_share) AS median_percentage_of_total_generation,
    count(*) AS row_count
FROM reading_shares
WHERE day IS NOT NULL
GROUP BY day, fuel_group, fuel_name
