-- The last version of each named market at each load time.
SELECT DISTINCT ON (market_ticker, ingested_at) *
FROM {{market_versions}}
WHERE market_ticker IS NOT NULL
ORDER BY market_ticker, ingested_at, batch_id DESC, raw_json DESC
