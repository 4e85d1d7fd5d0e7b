SELECT * FROM (
    SELECT DISTINCT ON (m.market_ticker)
        m.market_ticker, m.event_ticker, m.ingested_at, e.ingested_at AS event_version_at,
        coalesce(e.category, m.rule_category) AS category_then, m.category AS category_now
    FROM {{scored_markets}} AS m
    LEFT JOIN {{event_versions}} AS e ON e.event_ticker = m.event_ticker
        AND e.ingested_at <= m.ingested_at
    ORDER BY m.market_ticker, e.ingested_at DESC, e.batch_id DESC, e.raw_json DESC
)
WHERE category_then <> category_now
