-- uses: named_readings
SELECT publish_time, start_time, settlement_date, settlement_period, count(*) AS reading_count,
    coalesce(sum(generation), 0)::BIGINT AS total_generation,
    coalesce(sum(generation) FILTER (domestic), 0)::BIGINT AS domestic_generation,
    (sum(generation) FILTER (fuel_name = 'Wind'))::BIGINT AS wind_generation,
    wind_generation / nullif(domestic_generation, 0) AS wind_share
FROM named_readings
GROUP BY publish_time, start_time, settlement_date, settlement_period
