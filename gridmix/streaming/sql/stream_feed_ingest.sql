-- uses: feed_readings
SELECT DISTINCT publish_time, start_time, settlement_date, settlement_period, fuel_type, generation
FROM feed_readings
