WITH buckets AS (
    SELECT
        category, probability_bucket, count(*) AS n, sum(y)::BIGINT AS k,
        sum(price) / (1e6 * n) AS mean_prob,
        1.96::DOUBLE AS z
    FROM {{scored_markets}} GROUP BY category, probability_bucket
)
SELECT
    category, probability_bucket, n AS markets, k AS yes_markets, mean_prob AS avg_predicted_prob,
    if(k = 0, 0, (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z)) AS rate_low,
    if(k = n, 1, (k + z * z / 2 + z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z))
        AS rate_high,
    CASE WHEN mean_prob > rate_high THEN 'overpriced' WHEN mean_prob < rate_low THEN 'underpriced'
        ELSE 'consistent' END AS verdict
FROM buckets
