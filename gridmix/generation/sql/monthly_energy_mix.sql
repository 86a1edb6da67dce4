-- uses: hourly_levels
SELECT *,
    energy_mwh / nullif(max(energy_mwh) FILTER (detail = 'month')
        OVER (PARTITION BY month_start), 0)
        AS share_of_month
FROM (
    SELECT date_trunc('month', hour_start)::DATE AS month_start,
        CASE grouping(fuel_group, fuel_name) WHEN 0 THEN 'fuel' WHEN 1 THEN 'group' ELSE 'month' END
            AS detail,
        fuel_group, fuel_name, sum(level) AS energy_mwh
    FROM hourly_levels
    WHERE domestic
    GROUP BY month_start, ROLLUP (fuel_group, fuel_name)
)
