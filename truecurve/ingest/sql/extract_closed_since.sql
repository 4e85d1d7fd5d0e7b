WITH pages AS {{opened_pages}},
elements AS (
    SELECT page_id, generate_subscripts(elements, 1)::INT AS doc_no, feed,
        unnest(elements) AS element
    FROM pages
    WHERE feed IN ('events', 'markets')
        AND fetch_id NOT IN (SELECT fetch_id FROM pages WHERE is_bad)
),
documents AS (
    SELECT
        *,
        element ->> 'close_time' AS closing,
        CASE
            WHEN regexp_full_match(closing, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN TRY_CAST(regexp_extract(closing, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
        END AS close_time
    FROM elements
    WHERE (element ->> 'status') = 'closed'
)
SELECT
    page_id, doc_no, feed, element ->> if(feed = 'markets', 'ticker', 'event_ticker') AS ticker,
    close_time, element::VARCHAR AS document
FROM documents
LEFT JOIN ingestion_metadata USING (feed)
WHERE last_processed_ts IS NULL OR close_time >= last_processed_ts
