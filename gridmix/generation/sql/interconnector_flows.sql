-- uses: hourly_levels, wind_hours
SELECT *
FROM (
    SELECT hour_start::DATE AS flow_date, fuel_name, count(*) AS hour_count,
        sum(greatest(level, 0)) AS import_mwh, sum(greatest(-level, 0)) AS export_mwh
    FROM hourly_levels
    WHERE fuel_group = 'Interconnector'
    GROUP BY ALL
)
LEFT JOIN (
    SELECT hour_start::DATE AS flow_date, avg(wind_mw) AS mean_wind_mw FROM wind_hours GROUP BY ALL
) USING (flow_date)
