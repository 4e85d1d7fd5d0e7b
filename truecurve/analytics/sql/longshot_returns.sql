SELECT
    (price // 10000)::INT AS price_cent, count(*) AS markets, avg(p) AS avg_predicted_prob,
    avg(y) AS yes_rate, sum(y) / sum(p) AS yes_payout_ratio,
    sum(1 - y) / sum(1 - p) AS no_payout_ratio
FROM {{scored_markets}}
WHERE p > 0 AND p < 1
GROUP BY price_cent
