-- uses: current_readings, feed_readings
WITH versions AS (
    SELECT start_time, fuel_type, publish_time, generation, true AS held FROM current_readings
    UNION ALL
    SELECT started, fuel_type, published, generation, false
    FROM feed_readings JOIN fuel_types USING (fuel_type)
    WHERE started IS NOT NULL AND published IS NOT NULL AND generation IS NOT NULL
)
SELECT start_time, fuel_type, publish_time, generation,
    CASE WHEN held THEN 'kept'
         WHEN bool_or(held) OVER (PARTITION BY start_time, fuel_type) THEN 'updated'
         ELSE 'inserted' END AS merge_action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY start_time, fuel_type ORDER BY publish_time DESC, generation DESC, held DESC
) = 1
