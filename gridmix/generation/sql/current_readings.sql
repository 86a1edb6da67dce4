-- The last published value of each fuel at each start time.
-- uses: named_readings
SELECT started AS start_time, published AS publish_time, fuel_type, fuel_group, fuel_name, domestic,
    generation
FROM named_readings
WHERE started IS NOT NULL AND published IS NOT NULL AND generation IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY started, fuel_type ORDER BY published DESC, generation DESC) = 1
