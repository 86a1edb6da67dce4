-- uses: feed_response_validation, weather_response_validation
WITH calls AS (
    SELECT response_id, publish_from, publish_to, fetched_at, r.http_status, body, verdict
    FROM feed_responses AS r JOIN feed_response_validation USING (response_id)
), weather AS (
    SELECT 'history' AS feed, response_id, http_status, body FROM weather_responses
    UNION ALL SELECT 'forecast', response_id, http_status, body FROM forecast_responses
)
SELECT 'generation' AS feed, response_id AS call_id, http_status, verdict, body AS service_message, (
    SELECT first(later.response_id ORDER BY later.fetched_at, later.response_id) FROM calls AS later
    WHERE later.verdict = 'ok' AND later.publish_from = calls.publish_from
        AND later.publish_to = calls.publish_to
        AND (later.fetched_at, later.response_id) > (calls.fetched_at, calls.response_id)
) AS recovered_by
FROM calls WHERE verdict IN ('bad_status', 'not_array')
UNION ALL
SELECT 'register', workbook_id, http_status, 'bad_status', try(decode(body)), NULL
FROM register_workbooks WHERE http_status IS DISTINCT FROM 200
UNION ALL
SELECT feed, response_id, http_status, verdict, body, NULL
FROM weather JOIN weather_response_validation USING (feed, response_id)
WHERE verdict IN ('bad_status', 'no_hours')
