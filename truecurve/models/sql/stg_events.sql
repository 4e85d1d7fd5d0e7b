SELECT DISTINCT ON (event_ticker) * EXCLUDE (raw_json)
FROM {{event_versions}}
ORDER BY event_ticker, ingested_at DESC, batch_id DESC, raw_json DESC
