-- uses: time_balances
SELECT start_time, count(*) OVER last_day AS time_count,
    (sum(wind_mw) OVER last_day)::BIGINT AS wind_sum,
    (sum(domestic_mw) OVER last_day)::BIGINT AS domestic_sum,
    wind_sum / nullif(domestic_sum, 0) AS wind_share
FROM time_balances
WHERE wind_mw IS NOT NULL
WINDOW last_day AS (ORDER BY start_time RANGE INTERVAL 86399 SECOND PRECEDING)
