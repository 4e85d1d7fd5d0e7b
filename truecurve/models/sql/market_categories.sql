SELECT
    m.market_ticker, m.event_ticker, e.event_ticker IS NOT NULL AS has_event, r.rule_category,
    coalesce(e.category, r.rule_category) AS category,
    if(e.category IS NULL, 'rule', 'event') AS category_source
FROM {{stg_markets}} AS m
JOIN {{ticker_rules}} AS r ON r.event_ticker IS NOT DISTINCT FROM m.event_ticker
LEFT JOIN {{stg_events}} AS e ON e.event_ticker = m.event_ticker
