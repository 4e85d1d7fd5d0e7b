-- Every page with its documents and next cursor, or marked as bad.
WITH bodies AS (
    SELECT *, {{standard_json}} AS reply
    FROM (SELECT *, if(http_status = 200, body, NULL) AS text FROM api_pages)
)
SELECT
    page_id, fetch_id, feed, fetched_at, request_cursor,
    json_type(reply) IS DISTINCT FROM 'OBJECT' AS is_bad,
    json_extract(reply, '$."' || feed || '"')::VARCHAR AS listing,
    CASE WHEN json_type(listing) = 'ARRAY' THEN json_extract(listing, '$[*]') ELSE [] END
        AS elements,
    nullif(reply ->> 'cursor', '') AS next_cursor
FROM bodies
