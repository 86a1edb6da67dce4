-- uses: reading_shares, capacity_curve
WITH days AS (
    SELECT day, max(domestic_share) AS peak_share, max(generation) AS peak,
        greatest(ceil(epoch(TIMESTAMP '2025-02-01' - published) / 86400 / 90) - 1, 0)::INT
            AS period_index
    FROM reading_shares
    WHERE fuel_name = 'Wind' AND day IS NOT NULL AND published <= TIMESTAMP '2025-02-01'
    GROUP BY day, period_index
)
SELECT period_index, TIMESTAMP '2025-02-01' - to_days(90 * (period_index + 1)) AS publish_from,
    count(*) AS day_count, count(*) FILTER (peak_share < 0.1) AS low_day_count,
    median(peak_share) AS median_peak_share, max(peak) AS max_generation,
    max(peak / nullif(cumulative_installed_capacity_mw, 0)) AS max_capacity_ratio
FROM days LEFT JOIN capacity_curve ON calendar_date = day
GROUP BY period_index
