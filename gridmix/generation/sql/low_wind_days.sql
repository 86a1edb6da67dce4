-- uses: peak_shares
SELECT settlement_date, peak_share AS max_percentage_of_total_generation, max_generation,
    count(*) OVER () AS low_day_count
FROM peak_shares
WHERE peak_share < 0.1
