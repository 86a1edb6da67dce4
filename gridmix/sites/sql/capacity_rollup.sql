-- uses: running_sites
SELECT
    CASE grouping(country, region, county) WHEN 0 THEN 'county' WHEN 1 THEN 'region'
        WHEN 3 THEN 'country' ELSE 'all' END AS detail,
    country, region, county, count(*) AS site_count,
    coalesce(sum(number_of_turbines), 0)::BIGINT AS turbine_count,
    coalesce(sum(installed_capacity_mw), 0) AS capacity_mw,
    coalesce(sum(installed_capacity_mw) FILTER (starts_with(technology_type, 'Wind Offshore')), 0)
        AS offshore_mw
FROM running_sites
GROUP BY ROLLUP (country, region, county)
