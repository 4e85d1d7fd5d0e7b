SELECT
    category, probability_bucket, markets AS num_markets,
    avg_predicted_prob, avg_actual_outcome, avg_brier_score, calibration_error
FROM {{rounded_scores}}
WHERE level = 'bucket'
ORDER BY category, probability_bucket
