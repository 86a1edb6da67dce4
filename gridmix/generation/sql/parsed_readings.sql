-- The stored feed, with its day and times typed where their text is valid.
SELECT *,
    CASE WHEN regexp_full_match(settlement_date, '\d{4}-\d\d-\d\d') AND settlement_date >= '0001'
         THEN try_cast(settlement_date AS DATE) END AS day,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        AND start_time >= '0001'
         THEN try_strptime(start_time, '%Y-%m-%dT%H:%M:%SZ') END AS started,
    CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        AND publish_time >= '0001'
         THEN try_strptime(publish_time, '%Y-%m-%dT%H:%M:%SZ') END AS published
FROM fuel_readings
