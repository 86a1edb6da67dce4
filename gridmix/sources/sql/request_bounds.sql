-- The download requests whose bounds can be read and are in order, as Unix seconds.
SELECT *,
    epoch(try_cast(start_text || midnight AS TIMESTAMPTZ))::BIGINT AS start_epoch,
    epoch(try_cast(end_text || midnight AS TIMESTAMPTZ))::BIGINT AS end_epoch
FROM (
    SELECT *, if(request_kind = 'history', 'T00:00:00Z', '') AS midnight,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-][01]\d:[0-5]\d)' AS form
    FROM download_requests
)
WHERE regexp_full_match(start_text || midnight, form)
    AND regexp_full_match(end_text || midnight, form)
    AND start_epoch <= end_epoch
