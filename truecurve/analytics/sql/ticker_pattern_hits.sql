WITH markets AS (
    SELECT event_ticker, category, category_source, first_pattern
    FROM {{market_categories}} JOIN {{ticker_rules}} USING (event_ticker)
)
SELECT
    pattern, rule_category, count(event_ticker) AS matching_markets,
    count(*) FILTER (first_pattern = pattern) AS first_hit_markets,
    count(*) FILTER (first_pattern = pattern AND category_source = 'rule') AS fallback_markets,
    count(*) FILTER (first_pattern = pattern AND category_source = 'event' AND category <> rule_category)
        AS contradicted_markets
FROM {{ticker_patterns}} LEFT JOIN markets ON contains(event_ticker, pattern)
GROUP BY pattern, rule_category
