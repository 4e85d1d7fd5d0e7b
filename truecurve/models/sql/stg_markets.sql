SELECT DISTINCT ON (market_ticker) * EXCLUDE (raw_json)
FROM {{market_versions}}
ORDER BY market_ticker, ingested_at DESC, batch_id DESC, raw_json DESC
