-- uses: weather_bodies, weather_items
SELECT feed, response_id,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
         WHEN payload IS NULL THEN 'bad_json'
         WHEN json_type(payload, '$.hours') IS DISTINCT FROM 'ARRAY' THEN 'no_hours'
         WHEN has_bad_time THEN 'bad_time'
         WHEN first_lacking IS NOT NULL THEN 'missing_metric'
         ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'missing_metric' THEN metrics[first_lacking] END AS metric,
    CASE WHEN verdict = 'ok' THEN coalesce(item_count, 0) END AS hour_count
FROM weather_bodies
LEFT JOIN (
    SELECT feed, response_id, count(*) AS item_count, bool_or(hour_time IS NULL) AS has_bad_time,
        min(first_lacking) AS first_lacking
    FROM weather_items
    GROUP BY ALL
) USING (feed, response_id)
