WITH feeds AS (
    SELECT 'events' AS feed, count(*) AS old_rows FROM raw_events
    UNION ALL
    SELECT 'markets', count(*) FROM raw_markets
),
runs AS (
    SELECT feed, old_rows, count(page_id) AS loaded, TIMESTAMP '2026-01-01 06:00:00' AS clock
    FROM feeds LEFT JOIN {{extract_closed_since}} USING (feed)
    GROUP BY feed, old_rows
)
SELECT
    r.feed, loaded, old_rows + loaded AS raw_rows,
    if(loaded > 0, clock, m.last_processed_ts) AS last_processed_ts,
    if(loaded > 0, clock, m.last_successful_run) AS last_successful_run,
    if(m.feed IS NULL, nullif(loaded, 0), m.records_processed + loaded) AS records_processed,
    if(loaded > 0, 'SUCCESS', m.status) AS status
FROM runs AS r
LEFT JOIN ingestion_metadata AS m ON m.feed = r.feed
