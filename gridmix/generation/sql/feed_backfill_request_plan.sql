-- uses: feed_gaps
WITH missed AS (
    SELECT fuel_type, last_before + INTERVAL 301 SECOND AS earliest,
        first_after + INTERVAL 299 SECOND AS latest,
        unnest(generate_series(earliest::DATE, latest::DATE, INTERVAL 1 DAY)) AS midnight
    FROM feed_gaps
    WHERE last_before >= TIMESTAMP '2000-01-01' AND first_after <= timezone('UTC', now())
)
SELECT midnight::DATE AS publish_date, count(DISTINCT fuel_type) AS fuel_count,
    strftime(greatest(min(earliest), midnight), '%Y-%m-%dT%H:%M:%SZ') AS publish_from,
    strftime(least(max(latest), midnight + INTERVAL 86399 SECOND), '%Y-%m-%dT%H:%M:%SZ')
        AS publish_to,
    'publishDateTimeFrom=' || publish_from || '&publishDateTimeTo=' || publish_to AS query_string
FROM missed
GROUP BY midnight
