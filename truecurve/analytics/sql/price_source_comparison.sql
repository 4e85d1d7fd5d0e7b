SELECT
    category, count(*) AS markets, avg(yes_ask - yes_bid) AS avg_spread,
    avg(brier) AS last_brier_score,
    avg((previous_price / 100 - y) ^ 2) AS previous_brier_score,
    avg(((yes_bid + yes_ask) / 200 - y) ^ 2) AS mid_brier_score
FROM {{scored_markets}}
WHERE previous_price IS NOT NULL AND yes_bid BETWEEN 0 AND yes_ask AND yes_ask <= 100
    AND yes_ask - yes_bid < 100
GROUP BY category
