-- uses: time_balances
SELECT start_time::DATE AS peak_date, start_time AS peak_time, supply_mw, wind_mw,
    supply_mw - wind_mw AS residual_mw, wind_mw / nullif(supply_mw, 0) AS wind_share
FROM time_balances
QUALIFY row_number() OVER (PARTITION BY peak_date ORDER BY supply_mw DESC, start_time) = 1
