WITH steps AS (
    SELECT feed, last_processed_ts, last_successful_run, records_processed, status,
        NULL::TIMESTAMP AS called_at, NULL::BIGINT AS update_id
    FROM ingestion_metadata
    UNION ALL
    SELECT feed, last_processed_ts, if(status = 'SUCCESS', called_at, NULL), records_processed,
        status,
        called_at, update_id
    FROM metadata_updates
)
SELECT DISTINCT ON (feed)
    feed, last_processed_ts, last_successful_run,
    if(count(records_processed) OVER life = count(*) OVER life, sum(records_processed) OVER life, NULL)::BIGINT
        AS records_processed,
    status, count(update_id) OVER life AS updates_applied
FROM steps
WINDOW life AS (PARTITION BY feed)
ORDER BY feed, called_at DESC NULLS LAST, update_id DESC
