WITH markets AS (
    SELECT *, if(event_ticker IS NULL, 1, 1 / count(*) OVER (PARTITION BY event_ticker)) AS weight
    FROM {{scored_markets}}
)
SELECT
    category, probability_bucket, count(*) AS markets,
    count(DISTINCT event_ticker) + count(*) FILTER (event_ticker IS NULL) AS events,
    sum(weight) AS event_weight,
    sum(weight * p) / sum(weight) AS avg_predicted_prob,
    sum(weight * y) / sum(weight) AS avg_actual_outcome,
    sum(weight * brier) / sum(weight) AS avg_brier_score,
    sum(weight * (y - p)) / sum(weight) AS calibration_error
FROM markets
GROUP BY category, probability_bucket
