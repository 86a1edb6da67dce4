-- uses: peak_shares
SELECT cut::INT AS threshold_percent,
    count(peak_share) AS day_count,
    count(*) FILTER (peak_share < cut / 100) AS low_day_count,
    low_day_count / nullif(day_count, 0) AS low_day_fraction
FROM generate_series(5, 50, 5) AS thresholds(cut) LEFT JOIN peak_shares ON true
GROUP BY cut
