-- The readings of the accepted feed responses, with their day and times typed where valid.
-- uses: feed_items, feed_response_validation
SELECT response_id, item_index,
    item ->> 'publishTime' AS publish_time,
    item ->> 'startTime' AS start_time,
    item ->> 'settlementDate' AS settlement_date,
    try_cast(item ->> 'settlementPeriod' AS INT) AS settlement_period,
    item ->> 'fuelType' AS fuel_type,
    try_cast(item ->> 'generation' AS BIGINT) AS generation,
    CASE WHEN regexp_full_match(settlement_date, '\d{4}-\d\d-\d\d') AND settlement_date >= '0001'
         THEN try_cast(settlement_date AS DATE) END AS day,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        AND start_time >= '0001'
         THEN try_strptime(start_time, '%Y-%m-%dT%H:%M:%SZ') END AS started,
    CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        AND publish_time >= '0001'
         THEN try_strptime(publish_time, '%Y-%m-%dT%H:%M:%SZ') END AS published
FROM feed_items JOIN feed_response_validation USING (response_id)
WHERE verdict = 'ok'
