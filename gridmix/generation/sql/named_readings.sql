-- The readings of known fuels.
-- uses: parsed_readings
SELECT *, fuel_group <> 'Interconnector' AND fuel_name <> 'Pumped Storage' AS domestic
FROM parsed_readings JOIN fuel_types USING (fuel_type)
