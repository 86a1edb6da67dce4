-- uses: parsed_readings
WITH filings AS (
    SELECT started, settlement_date, day, settlement_period, count(*) AS row_count,
        timezone('Europe/London', timezone('UTC', started))::DATE AS expected_date
    FROM parsed_readings
    WHERE started IS NOT NULL
    GROUP BY started, settlement_date, day, settlement_period
)
SELECT started AS start_time, settlement_date, settlement_period, expected_date,
    1 + floor(
        (epoch(started) - epoch(timezone('Europe/London', expected_date::TIMESTAMP))) / 1800
    )::INT AS expected_period,
    row_count
FROM filings
WHERE day IS DISTINCT FROM expected_date OR settlement_period IS DISTINCT FROM expected_period
