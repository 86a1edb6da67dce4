-- uses: peak_shares
SELECT min(settlement_date) AS first_date, max(settlement_date) AS last_date, count(*) AS day_count,
    max(peak_share) AS best_share
FROM (
    SELECT *, settlement_date - (row_number() OVER (ORDER BY settlement_date))::INT AS spell
    FROM peak_shares
    WHERE peak_share < 0.1
)
GROUP BY spell
