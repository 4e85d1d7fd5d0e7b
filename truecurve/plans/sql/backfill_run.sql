WITH overdue AS MATERIALIZED (
    SELECT 'markets' AS feed, market_ticker AS ticker FROM {{unsettled_refetch_list}}
    UNION ALL
    SELECT 'events', event_ticker FROM {{orphan_event_backlog}}
),
pages AS MATERIALIZED {{opened_pages}},
elements AS (
    SELECT feed, fetched_at, page_id, generate_subscripts(elements, 1)::INT AS doc_no,
        unnest(elements) AS element
    FROM pages
    WHERE fetch_id NOT IN (SELECT fetch_id FROM pages WHERE is_bad)
),
found AS MATERIALIZED (
    SELECT DISTINCT ON (feed, ticker) *
    FROM (
        SELECT *, element ->> if(feed = 'markets', 'ticker', 'event_ticker') AS ticker FROM elements
    )
    JOIN overdue USING (feed, ticker)
    ORDER BY fetched_at DESC, page_id DESC, doc_no DESC
),
tickers AS (SELECT feed, ticker, page_id, doc_no FROM overdue LEFT JOIN found USING (feed, ticker)),
repaired AS (
    SELECT 'markets' AS feed, ingested_at, batch_id, raw_json FROM raw_markets
    UNION ALL
    SELECT 'events', ingested_at, batch_id, raw_json FROM raw_events
    UNION ALL
    SELECT feed, TIMESTAMP '2026-01-01 07:00:00', '2026-01-01T07:00:00', element::VARCHAR FROM found
)
FROM {{repair_outcome}}
