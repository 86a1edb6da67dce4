-- uses: peak_shares
SELECT settlement_date, wind_readings, peak_share, coalesce(peak_share < 0.1, false) AS is_low
FROM peak_shares
