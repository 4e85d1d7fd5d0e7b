-- The first pattern in every event ticker that either feed names, null included, and its category.
SELECT
    event_ticker,
    arg_min(pattern, place) AS first_pattern,
    coalesce(arg_min(rule_category, place), 'Other') AS rule_category
FROM (SELECT event_ticker FROM {{market_versions}} UNION SELECT event_ticker FROM {{event_versions}})
LEFT JOIN {{ticker_patterns}} ON contains(event_ticker, pattern)
GROUP BY event_ticker
