-- The rows of the per-market mart under each market and each event, with their category.
WITH details AS MATERIALIZED {{mart_market_details}}
SELECT 'markets' AS feed, market_ticker AS ticker, count(*) AS scored, min(category) AS category
FROM details GROUP BY market_ticker
UNION ALL
SELECT 'events', event_ticker, count(*), min(category)
FROM details WHERE event_ticker IS NOT NULL GROUP BY event_ticker
