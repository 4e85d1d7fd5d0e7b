SELECT
    m.market_ticker, event_ticker, status, result, last_price, volume, close_time, ingested_at,
    batch_id,
    versions, first_seen
FROM {{stg_markets}} AS m
JOIN (
    SELECT market_ticker, count(*) AS versions, min(ingested_at) AS first_seen
    FROM {{market_versions}} GROUP BY market_ticker
) AS v ON v.market_ticker IS NOT DISTINCT FROM m.market_ticker
