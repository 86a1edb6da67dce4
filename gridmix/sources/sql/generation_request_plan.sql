-- uses: request_bounds
SELECT request_id, (day - start_epoch // 86400)::INT AS slice_index,
    strftime(epoch_ms(1000 * greatest(start_epoch, day * 86400)), '%Y-%m-%dT%H:%M:%SZ')
        AS publish_from,
    strftime(epoch_ms(1000 * least(end_epoch, day * 86400 + 86399)), '%Y-%m-%dT%H:%M:%SZ')
        AS publish_to,
    'publishDateTimeFrom=' || publish_from || '&publishDateTimeTo=' || publish_to AS query_string
FROM (
    SELECT *, unnest(generate_series(start_epoch // 86400, end_epoch // 86400)) AS day
    FROM request_bounds
    WHERE request_kind = 'generation'
)
