WITH markets AS (
    SELECT *, if(volume > 0, volume::DOUBLE, NULL) AS weight,
        CASE WHEN volume > 0 THEN length(volume::VARCHAR) WHEN volume = 0 THEN 0 ELSE -1 END::INT
            AS volume_tier
    FROM {{scored_markets}}
)
SELECT
    category, volume_tier, count(*) AS markets,
    avg(p) AS avg_predicted_prob, avg(y) AS avg_actual_outcome, avg(brier) AS avg_brier_score,
    sum(weight * p) / sum(weight) AS weighted_predicted_prob,
    sum(weight * y) / sum(weight) AS weighted_actual_outcome,
    sum(weight * brier) / sum(weight) AS weighted_brier_score
FROM markets
GROUP BY category, volume_tier
