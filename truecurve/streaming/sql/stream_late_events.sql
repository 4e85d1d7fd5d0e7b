SELECT
    event_ticker, first_market_at, first_event_at,
    CASE
        WHEN first_event_at IS NULL THEN 'missing'
        WHEN first_event_at > first_market_at + INTERVAL 24 HOURS THEN 'late'
        ELSE 'on_time'
    END AS arrival
FROM (SELECT event_ticker, min(ingested_at) AS first_market_at FROM {{market_versions}} GROUP BY event_ticker)
LEFT JOIN (
    SELECT event_ticker, min(ingested_at) AS first_event_at
    FROM {{event_versions}} GROUP BY event_ticker
) USING (event_ticker)
WHERE event_ticker IS NOT NULL
