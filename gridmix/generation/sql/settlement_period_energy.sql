-- uses: named_readings
SELECT day AS settlement_date, settlement_period, fuel_name, count(*) AS reading_count,
    avg(generation) AS mean_mw, mean_mw / 2 AS energy_mwh
FROM (
    SELECT * FROM named_readings
    WHERE COLUMNS(['day', 'started', 'published', 'settlement_period', 'generation']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, settlement_period, started, fuel_type ORDER BY published DESC,
            generation DESC
    ) = 1
)
GROUP BY day, settlement_period, fuel_name
