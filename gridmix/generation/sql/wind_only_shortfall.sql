-- uses: wind_hours
SELECT wind_multiple, date_trunc('month', hour_start)::DATE AS month_start, count(*) AS hour_count,
    count(*) FILTER (gap > 0.000001) AS short_hours, sum(greatest(gap, 0)) AS shortfall_mwh,
    sum(greatest(-gap, 0)) AS surplus_mwh, max(gap) AS worst_gap_mw
FROM (
    SELECT *, supply_mw - wind_multiple * wind_mw AS gap
    FROM wind_hours, unnest([1, 2, 3, 5, 10]) AS multiples(wind_multiple)
)
GROUP BY wind_multiple, month_start
