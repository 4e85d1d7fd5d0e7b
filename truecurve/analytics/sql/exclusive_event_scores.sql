WITH sizes AS (
    SELECT event_ticker, count(*) AS staged FROM {{stg_markets}} GROUP BY event_ticker
)
SELECT
    event_ticker, any_value(m.category) AS category, count(*) AS markets, sum(y)::BIGINT AS winners,
    sum(p) AS prob_sum, sum(brier) AS event_brier_score,
    list(market_ticker ORDER BY p DESC, market_ticker NULLS LAST)[1] AS favourite_ticker,
    list(y ORDER BY p DESC, market_ticker NULLS LAST)[1] = 1 AS favourite_won
FROM {{scored_markets}} AS m
JOIN {{stg_events}} USING (event_ticker)
JOIN sizes USING (event_ticker)
WHERE mutually_exclusive
GROUP BY event_ticker, staged
HAVING count(*) = staged AND staged > 1
