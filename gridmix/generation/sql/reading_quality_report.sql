-- uses: parsed_readings
SELECT fuel_type,
    coalesce(fuel_type IN (SELECT fuel_type FROM fuel_types), false) AS mapped,
    count(*) AS row_count,
    count(*) - count(
        DISTINCT (publish_time, start_time, settlement_date, settlement_period, generation)
    ) AS repeated_rows,
    count(*) FILTER (generation IS NULL) AS null_generation_rows,
    count(*) FILTER (generation < 0) AS negative_rows,
    count(*) FILTER (day IS NULL) AS bad_date_rows,
    count(*) FILTER (started IS NULL OR published IS NULL) AS bad_time_rows
FROM parsed_readings
GROUP BY fuel_type
