WITH markets AS (
    SELECT *, avg(brier) OVER (PARTITION BY probability_bucket) AS usual FROM {{scored_markets}}
)
SELECT
    category, count(*) AS markets, avg(brier) AS avg_brier_score,
    avg(usual) AS expected_brier_score, avg(brier - usual) AS excess_brier_score
FROM markets
GROUP BY category
