-- The elements of every downloaded feed body that is a JSON array.
SELECT response_id, (generate_subscripts(items, 1) - 1)::INT AS item_index, unnest(items) AS item
FROM (
    SELECT response_id, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
    FROM feed_responses
    WHERE http_status = 200
)
