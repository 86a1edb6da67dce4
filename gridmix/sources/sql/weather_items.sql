-- Every hour of every weather response, with its time and the place of the first metric it lacks.
-- uses: weather_bodies
SELECT *,
    CASE WHEN regexp_full_match(item ->> 'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00')
         THEN try_strptime(item ->> 'time', '%Y-%m-%dT%H:%M:%S+00:00') END AS hour_time,
    list_position([
        coalesce(json_type(item, '$.' || name || '.sg'), 'ABSENT')
            IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
        FOR name IN metrics
    ], false) AS first_lacking
FROM (
    SELECT feed, response_id, point_id, latitude, longitude, fetched_at, metrics,
        (generate_subscripts(json_extract(payload, '$.hours[*]'), 1) - 1)::INT AS hour_index,
        unnest(json_extract(payload, '$.hours[*]')) AS item
    FROM weather_bodies
)
