-- The batch id is not returned, so here it also carries the order in which documents were fetched.
WITH extracted AS (
    SELECT
        feed, TIMESTAMP '2026-01-01 06:00:00' AS ingested_at,
        printf('2026-01-01T06:00:00 %012d', row_number() OVER (ORDER BY page_id, doc_no))
            AS batch_id,
        document AS raw_json
    FROM {{extract_closed_since}}
),
all_markets AS (
    FROM {{markets_after_load}} UNION ALL SELECT * EXCLUDE (feed) FROM extracted
    WHERE feed = 'markets'
),
all_events AS (
    FROM {{events_after_load}} UNION ALL SELECT * EXCLUDE (feed) FROM extracted
    WHERE feed = 'events'
)
FROM (
    WITH raw_markets AS (FROM all_markets), raw_events AS (FROM all_events)
    FROM {{mart_calibration_buckets}}
)
