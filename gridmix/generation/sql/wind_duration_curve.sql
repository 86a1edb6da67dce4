-- uses: time_balances
WITH years AS (
    SELECT year(start_time)::INT AS utc_year, count(*) AS time_count,
        list_reverse_sort(list(wind_mw)) AS outputs,
        list_reverse_sort(list(wind_mw / domestic_mw)) AS shares
    FROM time_balances
    WHERE wind_mw IS NOT NULL AND domestic_mw > 0
    GROUP BY utc_year
), places AS (
    SELECT *, (time_count - 1) * step // 100 + 1 AS place,
        least(place + 1, time_count) AS next_place,
        (time_count - 1) * step % 100 / 100 AS beyond
    FROM years, generate_series(0, 100) AS steps(step)
)
SELECT utc_year, step::INT AS percent_of_time, time_count,
    outputs[place] + beyond * (outputs[next_place] - outputs[place]) AS wind_mw,
    shares[place] + beyond * (shares[next_place] - shares[place]) AS wind_share
FROM places
