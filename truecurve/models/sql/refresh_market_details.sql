WITH all_markets AS {{markets_after_load}},
all_events AS {{events_after_load}},
earlier AS {{mart_market_details}},
later AS (
    WITH raw_markets AS (FROM all_markets), raw_events AS (FROM all_events)
    FROM {{mart_market_details}}
)
SELECT
    coalesce(n.market_ticker, o.market_ticker) AS market_ticker,
    CASE WHEN o.category IS NULL THEN 'insert' WHEN n.category IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    o.category AS old_category, n.category AS new_category,
    o.probability_bucket AS old_probability_bucket, n.probability_bucket AS new_probability_bucket,
    o.brier_score AS old_brier_score, n.brier_score AS new_brier_score
FROM (FROM earlier EXCEPT FROM later) AS o
FULL JOIN (FROM later EXCEPT FROM earlier) AS n ON n.market_ticker IS NOT DISTINCT
FROM o.market_ticker
