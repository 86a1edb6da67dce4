-- uses: wind_hours
WITH balances AS (
    SELECT wind_multiple, hour_start,
        sum((supply_mw - wind_multiple * wind_mw)::DECIMAL(30, 13))
            OVER (PARTITION BY wind_multiple ORDER BY hour_start) AS balance
    FROM wind_hours, unnest([3, 5, 10]) AS multiples(wind_multiple)
), deficits AS (
    SELECT *,
        (balance - least(min(balance)
            OVER (PARTITION BY wind_multiple ORDER BY hour_start), 0))::DOUBLE
            AS deficit
    FROM balances
)
SELECT wind_multiple, hour_start::DATE AS deficit_date, max(deficit) AS peak_deficit_mwh,
    arg_max(deficit, hour_start) AS closing_deficit_mwh,
    max(peak_deficit_mwh)
        OVER (PARTITION BY wind_multiple ORDER BY deficit_date) AS storage_needed_mwh
FROM deficits
GROUP BY wind_multiple, deficit_date
