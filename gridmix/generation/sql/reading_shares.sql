-- Domestic readings with the totals of their snapshot.
-- uses: named_readings
SELECT *,
    coalesce(sum(generation) OVER snapshot, 0)::BIGINT AS total_generation,
    coalesce(sum(generation) FILTER (domestic) OVER snapshot, 0)::BIGINT AS domestic_generation,
    generation / nullif(total_generation, 0) AS supply_share,
    generation / nullif(domestic_generation, 0) AS domestic_share
FROM named_readings
WINDOW snapshot AS (PARTITION BY publish_time, start_time, settlement_date, settlement_period)
QUALIFY domestic
