-- uses: hourly_levels
SELECT hour_start,
    max(level) FILTER (fuel_name = 'Wind') AS wind_mw,
    max(level) FILTER (fuel_name = 'CCGT') AS ccgt_mw,
    max(level) FILTER (fuel_name = 'Nuclear') AS nuclear_mw,
    max(level) FILTER (fuel_name = 'Biomass') AS biomass_mw,
    max(level) FILTER (fuel_name = 'Hydro') AS hydro_mw,
    max(level) FILTER (fuel_name = 'Pumped Storage') AS pumped_storage_mw,
    max(level) FILTER (fuel_name = 'Coal') AS coal_mw,
    max(level) FILTER (fuel_name = 'OCGT') AS ocgt_mw,
    max(level) FILTER (fuel_name = 'Oil') AS oil_mw,
    max(level) FILTER (fuel_name = 'Other') AS other_mw,
    sum(level) FILTER (fuel_group = 'Interconnector') AS interconnector_mw,
    sum(level) AS supply_mw
FROM hourly_levels
GROUP BY hour_start
