SELECT
    market_ticker, event_ticker, m.status, close_time,
    (last_processed_ts::DATE - close_time::DATE)::INT AS days_overdue,
    market_ticker IN (
        SELECT market_ticker FROM {{market_versions}}
        WHERE status IN ('determined', 'settled', 'finalized') AND market_ticker IS NOT NULL
    ) AS was_settled
FROM {{stg_markets}} AS m
JOIN ingestion_metadata ON feed = 'markets' AND close_time < last_processed_ts
WHERE market_ticker IS NOT NULL
    AND coalesce(m.status, '') NOT IN ('determined', 'settled', 'finalized')
