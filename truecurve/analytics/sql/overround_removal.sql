-- The exponent by bisection on its logarithm.
WITH RECURSIVE markets AS (
    SELECT market_ticker, event_ticker, p FROM {{scored_markets}}
    SEMI JOIN {{exclusive_event_scores}} USING (event_ticker)
    QUALIFY min(p) OVER (PARTITION BY event_ticker) > 0
        AND max(p) OVER (PARTITION BY event_ticker) < 1
),
search (event_ticker, prices, low, high, step) AS (
    SELECT event_ticker, list(p), -10::DOUBLE, 20::DOUBLE, 0 FROM markets GROUP BY event_ticker
    UNION ALL
    SELECT event_ticker, prices, if(too_low, middle, low), if(too_low, high, middle), step + 1
    FROM (
        SELECT *, list_sum([p ^ exp(middle) FOR p IN prices]) > 1 AS too_low
        FROM (SELECT *, (low + high) / 2 AS middle FROM search WHERE step < 60)
    )
)
SELECT market_ticker, event_ticker, p AS predicted_prob, exp(low) AS exponent,
    p ^ exp(low) AS fair_prob
FROM markets JOIN search USING (event_ticker)
WHERE step = 60
