WITH extended AS {{markets_after_load}},
stored AS (
    SELECT market_ticker, max((ingested_at, batch_id, raw_json)) AS version
    FROM {{market_versions}} GROUP BY market_ticker
),
merged AS (
    WITH raw_markets AS (FROM extended)
    SELECT DISTINCT ON (market_ticker) * FROM {{market_versions}}
    ORDER BY market_ticker, ingested_at DESC, batch_id DESC, raw_json DESC
)
SELECT
    m.market_ticker, event_ticker, status, result, last_price, volume, close_time, ingested_at,
    batch_id,
    CASE
        WHEN s.version IS NULL THEN 'inserted'
        WHEN (ingested_at, batch_id, raw_json) > s.version THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM merged AS m
LEFT JOIN stored AS s ON s.market_ticker IS NOT DISTINCT FROM m.market_ticker
