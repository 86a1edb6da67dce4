-- uses: feed_readings
SELECT response_id, item_index, publish_time, start_time, day AS settlement_date, settlement_period,
    fuel_type, generation, fuel_group, fuel_name,
    coalesce(sum(generation) OVER snapshot, 0)::BIGINT AS total_generation,
    generation / nullif(total_generation, 0) AS percentage_of_total_generation
FROM feed_readings AS r JOIN fuel_types USING (fuel_type)
WINDOW snapshot AS (
    PARTITION BY response_id, publish_time, start_time, r.settlement_date, settlement_period
)
QUALIFY fuel_group <> 'Interconnector' AND fuel_name <> 'Pumped Storage'
    AND (day IS NOT NULL OR r.settlement_date IS NULL)
