-- Wind's best domestic share and output on each settlement day.
-- uses: reading_shares
SELECT day AS settlement_date, count(*) AS wind_readings, max(domestic_share) AS peak_share,
    max(generation) AS max_generation
FROM reading_shares
WHERE fuel_name = 'Wind' AND day IS NOT NULL
GROUP BY day
