-- The raw rows of both feeds with their tickers.
SELECT 'markets' AS feed, market_ticker AS ticker, ingested_at, batch_id, raw_json
FROM {{market_versions}}
UNION ALL
SELECT 'events', event_ticker, ingested_at, batch_id, raw_json FROM {{event_versions}}
