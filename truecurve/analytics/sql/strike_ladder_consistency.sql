WITH markets AS (
    SELECT m.*, TRY_CAST(doc ->> '$.strike.floor' AS DECIMAL(30, 8)) AS threshold
    FROM {{scored_markets}} AS m
    JOIN {{latest_market_documents}} AS d ON d.market_ticker IS NOT DISTINCT FROM m.market_ticker
    WHERE (doc ->> '$.strike.kind') = 'greater'
),
rungs AS (
    SELECT
        event_ticker, category, threshold, max(y) = 1 AS reached, min(y) = 0 AS missed,
        min(last_price) FILTER (last_price > 0)
        - lag(max(last_price) FILTER (last_price > 0) IGNORE NULLS)
            OVER (PARTITION BY event_ticker ORDER BY threshold) AS rise
    FROM markets
    WHERE event_ticker IS NOT NULL AND threshold IS NOT NULL
    GROUP BY event_ticker, category, threshold
)
SELECT
    event_ticker, category, count(*) AS rungs, count(*) FILTER (rise > 0) AS price_inversions,
    max(rise) FILTER (rise > 0) AS largest_inversion,
    coalesce(max(threshold) FILTER (reached) >= min(threshold) FILTER (missed), false)
        AS outcomes_contradict
FROM rungs
GROUP BY event_ticker, category
HAVING count(*) > 1
