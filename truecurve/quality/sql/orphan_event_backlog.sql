SELECT event_ticker, markets, coalesce(scored, 0) AS scored_markets, total_volume, waiting_since,
    rule_category
FROM (
    SELECT event_ticker, count(*) AS markets, sum(volume)::DECIMAL(30, 0) AS total_volume
    FROM {{stg_markets}} GROUP BY event_ticker
)
JOIN (
    SELECT event_ticker, min(ingested_at) AS waiting_since
    FROM {{market_versions}} GROUP BY event_ticker
) USING (event_ticker)
JOIN {{ticker_rules}} USING (event_ticker)
LEFT JOIN (
    SELECT event_ticker, count(*) AS scored FROM {{scored_markets}} GROUP BY event_ticker
) USING (event_ticker)
ANTI JOIN {{stg_events}} USING (event_ticker)
