-- uses: feed_readings
SELECT response_id, published AS publish_time, started AS start_time, day AS settlement_date,
    settlement_period, fuel_type, generation
FROM feed_readings
