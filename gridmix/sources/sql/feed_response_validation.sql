-- uses: feed_items
WITH checks AS (
    SELECT response_id, count(*) AS item_count,
        bool_or(json_type(item) IS DISTINCT FROM 'OBJECT') AS has_non_object,
        bool_or(
            json_type(item, '$.publishTime') NOT IN ('VARCHAR', 'NULL')
            OR json_type(item, '$.startTime') NOT IN ('VARCHAR', 'NULL')
            OR json_type(item, '$.settlementDate') NOT IN ('VARCHAR', 'NULL')
            OR json_type(item, '$.fuelType') NOT IN ('VARCHAR', 'NULL')
            OR json_type(item, '$.settlementPeriod') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            OR json_type(item, '$.generation') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            OR ((item ->> 'settlementPeriod') IS NOT NULL
                AND try_cast(item ->> 'settlementPeriod' AS INT) IS NULL)
            OR ((item ->> 'generation') IS NOT NULL
                AND try_cast(item ->> 'generation' AS BIGINT) IS NULL)
        ) AS has_bad_type
    FROM feed_items
    GROUP BY response_id
)
SELECT response_id, http_status,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
         WHEN json_valid(body) IS NOT TRUE THEN 'bad_json'
         WHEN json_type(body) <> 'ARRAY' OR has_non_object THEN 'not_array'
         WHEN has_bad_type THEN 'bad_type'
         ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok' THEN coalesce(item_count, 0) END AS reading_count
FROM feed_responses LEFT JOIN checks USING (response_id)
